-- The newest accepted response of each feed and office, and the runs after it.
-- uses: response_validation, usable_responses
SELECT v.feed, v.office_id, latest.response_id, latest.run_at,
    v.feed || strftime(latest.run_at, '/%Y/%m/%d') AS folder,
    count(*) FILTER (v.verdict = 'accepted') AS accepted_count,
    count(DISTINCT v.run_at) FILTER (latest.run_at IS NULL OR v.run_at > latest.run_at)
        AS failed_runs_since
FROM response_validation v
LEFT JOIN usable_responses latest
    ON latest.latest_of_office AND latest.feed = v.feed AND latest.office_id = v.office_id
GROUP BY ALL
