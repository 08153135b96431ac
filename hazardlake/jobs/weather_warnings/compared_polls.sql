-- uses: polled_warnings
SELECT * FROM polled_warnings WHERE accepted
