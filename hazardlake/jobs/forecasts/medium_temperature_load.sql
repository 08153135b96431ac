-- uses: landed_medium_temps
SELECT * EXCLUDE (office_id) FROM landed_medium_temps
