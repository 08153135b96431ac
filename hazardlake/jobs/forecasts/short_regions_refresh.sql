-- The still valid entries of each office's newest short-range list.
-- uses: landed_region_entries
SELECT reg_id, tm_st, tm_ed, reg_sp, reg_name, data_key, tm_st AS created_at, tm_st AS updated_at
FROM landed_region_entries
WHERE feed = 'short_regions' AND latest_of_office AND year(tm_ed) = 2100
