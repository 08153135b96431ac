-- Each earthquake message with the first list to arrive that answers it, and the year's final count.
-- uses: stream_emergency_alerts, usable_responses, xml_records
WITH lists AS (
    SELECT office_id, year, run_at, response_id, count(pos) AS events
    FROM usable_responses
    LEFT JOIN xml_records USING (response_id)
    WHERE feed = 'earthquakes'
    GROUP BY ALL
), answers AS (
    SELECT m.office_id, sn, first_seen_at, response_id, run_at, events
    FROM stream_emergency_alerts m
    LEFT JOIN lists l
        ON l.office_id = m.office_id AND l.year = year(first_seen_at) AND run_at >= first_seen_at
    WHERE is_quake
    QUALIFY row_number() OVER (PARTITION BY m.office_id, sn ORDER BY response_id) = 1
)
SELECT office_id, sn, first_seen_at AS requested_at, response_id AS catalog_response_id,
    events AS earthquake_count,
    first_value(events) OVER (
        PARTITION BY office_id, year(first_seen_at) ORDER BY run_at DESC NULLS LAST, response_id DESC
    ) AS scorecard_count
FROM answers
