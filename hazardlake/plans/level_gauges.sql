-- uses: finite_gauges
SELECT * FROM finite_gauges WHERE kind = 'level'
