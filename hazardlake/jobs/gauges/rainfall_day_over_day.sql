-- Each rounded mean beside the previous one. Going through a decimal keeps exact halves exact.
-- uses: rainfall_local_summary
SELECT *, lag(today) OVER (PARTITION BY rel_river, sido ORDER BY obs_date) AS yesterday,
    round(today - yesterday, 2) AS diff
FROM (
    SELECT obs_date, rel_river, sido, round(avg_rainfall::DECIMAL(28, 10), 2)::DOUBLE AS today
    FROM rainfall_local_summary
)
