-- uses: log_fragments
SELECT log_id, dag_id, run_id, task_id, ended_at,
    if(outcome = 'success', 'Process Success :sunny:', 'Process Failed :cloud:') AS title,
    if(log_text IS NULL, '로그 정보가 없습니다.', coalesce(array_to_string(fragments, chr(10)), ''))
        AS excerpt
FROM log_fragments
