-- Every response with the size and digest of its body, and its verdict.
-- uses: response_validation
SELECT r.* EXCLUDE (body),
    strlen(coalesce(body, '')) AS byte_count,
    sha256(coalesce(body, '')) AS body_sha256,
    verdict
FROM feed_responses r
JOIN response_validation USING (response_id)
