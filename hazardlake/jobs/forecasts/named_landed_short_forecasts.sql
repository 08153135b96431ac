-- Landed forecasts with each name that the list of their own office and run gives the region.
-- uses: landed_short_forecasts, landed_region_entries
SELECT f.*, reg_name
FROM landed_short_forecasts f
JOIN landed_region_entries USING (office_id, run_at, reg_id)
WHERE feed = 'short_regions' AND year(tm_ed) = 2100
