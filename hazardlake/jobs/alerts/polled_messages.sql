-- The emergency messages of every usable poll, numbered within it.
-- uses: feed_records
SELECT office_id, run_at::DATE AS day, run_at, response_id, pos, accepted,
    row_number() OVER (PARTITION BY response_id ORDER BY f[1].whole NULLS LAST, pos)::INT AS seq,
    f[1].whole AS sn,
    nullif(f[2].raw, '') AS crt_dt,
    nullif(f[3].raw, '') AS area,
    nullif(f[4].raw, '') AS urgency,
    nullif(f[5].raw, '') AS disaster_type,
    nullif(replace(f[6].raw, chr(13) || chr(10), ' '), '') AS content,
    contains(concat_ws(' ', disaster_type, content), '지진') AS is_quake
FROM feed_records
WHERE feed = 'emergency_messages'
