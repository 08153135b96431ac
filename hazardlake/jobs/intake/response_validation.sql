-- One verdict per landed response. DuckDB has no XML parser, so an XML body counts as whole here
-- if it runs from a tag to the end of its <response> element.
WITH formats AS (
    SELECT *,
        CASE
            WHEN feed IN ('short_regions', 'medium_regions', 'short_forecast', 'medium_temp',
                'medium_sky', 'station_list', 'daily_obs', 'warning_log', 'current_warnings',
                'typhoons') THEN 'text'
            WHEN feed IN ('rain_gauges', 'level_gauges', 'rain_gauge_detail', 'level_gauge_detail',
                'rain_readings', 'level_readings', 'provider_forecast', 'flood_notices',
                'emergency_messages') THEN 'json'
            WHEN feed IN ('earthquakes', 'drought_index', 'fire_index') THEN 'xml'
            WHEN feed IN ('dust_page', 'fire_page') THEN 'html'
        END AS format
    FROM feed_responses
), checked AS (
    SELECT *,
        CASE
            WHEN status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN body IS NULL OR regexp_full_match(body, '[[:space:]]*') THEN 'empty'
            WHEN format IS NULL THEN 'unknown_feed'
            WHEN NOT CASE format
                WHEN 'text' THEN contains(body, '#START7777') AND contains(body, '#7777END')
                WHEN 'json' THEN json_valid(body) AND regexp_matches(body, '^\s*\{')
                WHEN 'xml' THEN regexp_full_match(body, '(?s)\s*<.*</response>\s*')
                ELSE contains(body, '</html>')
            END THEN 'broken'
            WHEN feed IN ('short_regions', 'short_forecast') AND hour(run_at) NOT IN (6, 12, 18)
                THEN 'wrong_hour'
        END AS fault
    FROM formats
)
SELECT response_id, feed, office_id, subject, run_at,
    CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN response_id < max(response_id) OVER retries THEN 'superseded'
        ELSE 'accepted'
    END AS verdict
FROM checked
WINDOW retries AS (PARTITION BY feed, office_id, subject, run_at, fault)
