-- Each office's newest snapshot with its codes on the warning map.
-- uses: current_warnings_load, province_codes
SELECT w.* EXCLUDE (run_at, wrn_cmd, ed_tm), code
FROM current_warnings_load w
LEFT JOIN province_codes ON sheet = 'warning' AND region_name = reg_up_ko
QUALIFY run_at = max(run_at) OVER (PARTITION BY office_id)
