-- The rows of each office's last poll that changed something, with their map codes.
-- uses: current_warnings_load, warning_changes, province_codes
SELECT w.* EXCLUDE (run_at), run_at AS data_key, code
FROM current_warnings_load w
JOIN (SELECT office_id, max(run_at) AS run_at FROM warning_changes GROUP BY ALL)
    USING (office_id, run_at)
LEFT JOIN province_codes ON sheet = 'iso' AND region_name = reg_up_ko
