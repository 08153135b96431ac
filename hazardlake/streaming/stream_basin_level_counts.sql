-- uses: water_level_summary
SELECT * FROM water_level_summary
