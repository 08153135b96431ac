-- The readable entries of all accepted region lists.
-- uses: feed_records
SELECT feed, office_id, run_at, response_id, pos, latest_of_office,
    f[1].text AS reg_id, f[2].to_minute AS tm_st, f[3].to_minute AS tm_ed, f[4].text AS reg_sp,
    array_to_string(list_transform(f[5:], lambda word: word.text), ' ') AS reg_name,
    if(feed = 'short_regions', date_trunc('hour', run_at - INTERVAL 1 HOUR), run_at) AS data_key
FROM feed_records
WHERE feed IN ('short_regions', 'medium_regions') AND accepted
    AND len(f) >= 5 AND tm_st IS NOT NULL AND tm_ed IS NOT NULL
