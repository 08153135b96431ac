-- uses: compared_polls
SELECT office_id, run_at, warning.*, ed_tm FROM compared_polls
