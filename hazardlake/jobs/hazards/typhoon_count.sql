-- The lines of each year's latest list whose fourth field is exactly 1 or 2.
-- uses: usable_responses, data_lines
SELECT office_id, year, count(*) FILTER (fields[4] IN ('1', '2')) AS typhoon, run_at AS updated_at
FROM usable_responses
LEFT JOIN data_lines USING (response_id)
WHERE feed = 'typhoons' AND latest_of_subject AND year IS NOT NULL
GROUP BY ALL
