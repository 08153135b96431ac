-- The messages that a poll lists beyond the day's previous count.
-- uses: polled_messages, message_polls
SELECT response_id, seq, m.office_id, m.run_at, sn, is_quake,
    concat_ws(chr(10),
        '<긴급 재난 문자 알림!>',
        '', '<지역> ', coalesce(area, 'N/A'),
        '', '<발생 시간> ', coalesce(crt_dt, 'N/A'),
        '', '<긴급단계> ', coalesce(urgency, 'N/A'),
        '', '<재해 구분명> ', coalesce(disaster_type, 'N/A'),
        '', '<내용> ', coalesce(content, 'N/A')
    ) AS message
FROM polled_messages m
JOIN message_polls USING (response_id)
WHERE seq > listed_before
