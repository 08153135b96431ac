-- Every accepted list of a year's earthquakes, with its number of events.
-- uses: usable_responses, xml_records
SELECT office_id, year, run_at, response_id, latest_of_subject, count(pos) AS events
FROM usable_responses
LEFT JOIN xml_records USING (response_id)
WHERE feed = 'earthquakes' AND accepted AND year IS NOT NULL
GROUP BY ALL
