-- Faultless responses, marked where they are accepted and where they are the latest.
-- uses: response_validation
SELECT r.*,
    verdict = 'accepted' AS accepted,
    CASE WHEN regexp_full_match(r.subject, '[0-9]{4}') THEN TRY_CAST(r.subject AS INT) END AS year,
    row_number() OVER (
        PARTITION BY r.feed, r.office_id ORDER BY r.run_at DESC, response_id DESC
    ) = 1 AS latest_of_office,
    row_number() OVER (
        PARTITION BY r.feed, r.office_id, r.subject ORDER BY r.run_at DESC, response_id DESC
    ) = 1 AS latest_of_subject
FROM feed_responses r
JOIN response_validation USING (response_id)
WHERE verdict IN ('accepted', 'superseded')
