-- The five sources' counts side by side.
-- uses: earthquake_lists, typhoon_count, dust_day_count, forest_fire_count
-- uses: flood_drought_running_totals
SELECT office_id, year, events AS equake, typhoon, dust, frfire, flood, drought,
    greatest(run_at, t.updated_at, d.updated_at, f.updated_at, data_key) AS updated_at
FROM (SELECT * FROM earthquake_lists WHERE latest_of_subject)
FULL JOIN typhoon_count t USING (office_id, year)
FULL JOIN dust_day_count d USING (office_id, year)
FULL JOIN forest_fire_count f USING (office_id, year)
FULL JOIN (
    SELECT *
    FROM flood_drought_running_totals
    QUALIFY data_key = max(data_key) OVER (PARTITION BY office_id, year)
) USING (office_id, year)
