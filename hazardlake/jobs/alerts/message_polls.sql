-- Accepted polls that list a message, with their count and that of the day's preceding poll.
-- uses: polled_messages
SELECT office_id, day, run_at, response_id, count(*) AS listed,
    lag(count(*), 1, 0) OVER (PARTITION BY office_id, day ORDER BY run_at, response_id)
        AS listed_before
FROM polled_messages
WHERE accepted
GROUP BY office_id, day, run_at, response_id
