-- One alert per office and serial number, from the first record to arrive.
-- uses: polled_messages
SELECT office_id, sn, run_at AS first_seen_at, crt_dt, area, urgency, disaster_type, content,
    is_quake
FROM polled_messages
WHERE sn IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY office_id, sn ORDER BY response_id, pos) = 1
