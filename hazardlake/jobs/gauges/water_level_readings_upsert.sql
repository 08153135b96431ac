-- uses: upserted_readings
SELECT * EXCLUDE (feed, rainfall) FROM upserted_readings WHERE feed = 'level_readings'
