-- Each task attempt with the last-starting counter or error of every line that has one.
SELECT *,
    string_split(log_text, chr(10))
        .list_transform(lambda line: regexp_extract(line,
            '^.*(INFO - [0-9]+ rows 데이터를 읽었습니다\.|INFO - [0-9]+ 건 저장되었습니다\.'
            || '|INFO - 성공적으로 적재된 행 수: [0-9]+|ERROR - .+)', 1))
        .list_filter(lambda fragment: fragment <> '') AS fragments
FROM task_logs
