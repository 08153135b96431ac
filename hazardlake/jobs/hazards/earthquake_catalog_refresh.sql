-- The events of each office's and year's latest list.
-- uses: feed_records
SELECT office_id, year, pos::INT AS item_no,
    f[1].text AS place, f[2].plain::DOUBLE AS lat, f[3].plain::DOUBLE AS lon,
    f[4].plain::DOUBLE AS magnitude, f[5].text AS intensity, f[6].to_second AS eq_time,
    run_at AS data_key, f[7].to_minute AS created_at, run_at AS updated_at
FROM feed_records
WHERE feed = 'earthquakes' AND latest_of_subject AND year IS NOT NULL
