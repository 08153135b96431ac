-- The distinct warnings of each office's newest usable poll that lists any.
-- uses: polled_warnings, province_codes
SELECT DISTINCT office_id, warning.*, code
FROM polled_warnings
LEFT JOIN province_codes ON sheet = 'iso' AND region_name = warning.reg_up_ko
QUALIFY rank() OVER (PARTITION BY office_id ORDER BY run_at DESC, response_id DESC) = 1
