-- Each poll that alerted on an earthquake, with the first list fetched at or after it.
-- uses: emergency_alerts, earthquake_lists
SELECT p.*, l.response_id AS catalog_response_id, l.events AS earthquake_count
FROM (
    SELECT response_id, office_id, run_at, count(*) AS quake_messages
    FROM emergency_alerts
    WHERE is_quake
    GROUP BY ALL
) p
LEFT JOIN earthquake_lists l
    ON l.office_id = p.office_id AND l.year = year(p.run_at) AND l.run_at >= p.run_at
QUALIFY row_number() OVER (PARTITION BY p.response_id ORDER BY l.run_at, l.response_id) = 1
