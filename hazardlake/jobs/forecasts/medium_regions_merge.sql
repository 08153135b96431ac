-- One row per region key: its last open-ended landed entry, or else its best stored one.
-- uses: landed_region_entries
SELECT reg_id, tm_st, tm_ed, reg_sp, reg_name, data_key, tm_st AS created_at, tm_st AS updated_at
FROM (
    SELECT * FROM landed_region_entries
    WHERE feed = 'medium_regions' AND tm_ed = TIMESTAMP '2100-12-31'
    UNION ALL BY NAME
    SELECT * FROM forecast_regions WHERE horizon = 'medium'
)
QUALIFY row_number() OVER (
    PARTITION BY reg_id, tm_st, tm_ed
    ORDER BY run_at DESC NULLS LAST, response_id DESC, pos DESC, data_key DESC, reg_name, reg_sp
) = 1
