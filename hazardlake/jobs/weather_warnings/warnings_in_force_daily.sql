-- Every episode spread over its days through 11 August 2024.
-- uses: warning_episodes
SELECT day, wrn_id,
    count(DISTINCT reg_id) AS region_count,
    count(*) FILTER (started_at::DATE = day) AS started_count,
    count(*) FILTER (ended_at::DATE = day) AS ended_count
FROM (
    SELECT *,
        unnest(generate_series(
            started_at::DATE, least(ended_at::DATE, DATE '2024-08-11'), INTERVAL 1 DAY
        ))::DATE AS day
    FROM warning_episodes
)
GROUP BY ALL
