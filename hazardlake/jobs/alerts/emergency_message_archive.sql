-- Each office's latest poll, and each day's latest poll that changed the count.
-- uses: polled_messages, message_polls
WITH copies AS (
    SELECT 'latest' AS copy_kind, arg_max(response_id, (run_at, response_id)) AS response_id
    FROM message_polls
    GROUP BY office_id
    UNION ALL
    SELECT 'dated', arg_max(response_id, (run_at, response_id))
    FROM message_polls
    WHERE listed <> listed_before
    GROUP BY office_id, day
)
SELECT copy_kind, office_id, day, seq, sn, crt_dt, area, urgency, disaster_type, content
FROM copies
JOIN polled_messages USING (response_id)
