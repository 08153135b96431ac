-- One message per poll and kind of change.
-- uses: warning_changes
SELECT office_id, run_at, change, count(*) AS warning_count,
    concat_ws(chr(10),
        format('|| 특보 {} || 현재시각: {} || ',
            if(change = 'issued', '발생', '해제'), strftime(run_at, '%Y-%m-%d %H:%M:%S')),
        '', repeat('=', 34), string_agg(block, chr(10) ORDER BY block), repeat('=', 34)
    ) AS message
FROM (
    SELECT *,
        concat_ws(chr(10),
            '지역 : ' || coalesce(reg_up_ko, 'N/A'),
            '상세 위치 : ' || coalesce(reg_ko, 'N/A'),
            '발효시간 : ' || coalesce(strftime(tm_ef, '%Y-%m-%d %H:%M:%S'), 'N/A'),
            '특보명 : ' || coalesce(wrn_id, 'N/A'),
            '수준 : ' || coalesce(wrn_lvl, 'N/A'),
            repeat('-', 34)
        ) AS block
    FROM warning_changes
)
GROUP BY office_id, run_at, change
