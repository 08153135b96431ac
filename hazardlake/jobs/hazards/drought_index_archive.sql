-- The SPI3 values of the week before each run's week.
-- uses: feed_records
SELECT office_id, f[1].to_day::DATE AS anldt, f[2].text AS anlrst, f[3].plain::DOUBLE AS anlval,
    f[4].text AS hjdcd, run_at AS data_key
FROM feed_records
WHERE feed = 'drought_index' AND accepted AND f[5].text = 'SPI3'
    AND date_trunc('week', anldt + 7) = date_trunc('week', run_at)
