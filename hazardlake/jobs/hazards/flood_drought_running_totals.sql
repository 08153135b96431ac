-- Each run's floods and droughts, and the year's totals after it.
-- uses: drought_index_extremes
SELECT *,
    (sum(flood_added) OVER so_far)::BIGINT AS flood,
    (sum(drought_added) OVER so_far)::BIGINT AS drought
FROM (
    SELECT office_id, year(anldt)::INT AS year, data_key,
        count(*) FILTER (hazard = 'flood') AS flood_added,
        count(*) FILTER (hazard = 'drought') AS drought_added
    FROM drought_index_extremes
    GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY office_id, year ORDER BY data_key)
