-- The data lines of text responses, with the trimmed fields that their feed's rules leave.
-- uses: usable_responses
WITH lines AS (
    SELECT response_id, feed, unnest(parts) AS line, generate_subscripts(parts, 1) AS pos
    FROM (
        SELECT *, regexp_split_to_array(body, '\r?\n') AS parts
        FROM usable_responses
        WHERE contains(body, '#START7777')
    )
), split AS (
    SELECT *,
        CASE
            WHEN feed IN ('short_regions', 'medium_regions', 'station_list', 'daily_obs')
                THEN regexp_extract_all(line, '[^[:space:]]+')
            WHEN feed IN ('medium_temp', 'medium_sky')
                THEN regexp_extract_all(line, '[^,[:space:]](?:[^,]*[^,[:space:]])?')
            ELSE string_split(line, ',')
        END AS cells
    FROM lines
    WHERE regexp_matches(line, '[^[:space:]]') AND NOT starts_with(line, '#')
)
SELECT response_id, pos, line,
    CASE
        WHEN feed IN ('short_forecast', 'warning_log')
            OR feed IN ('station_list', 'medium_temp', 'medium_sky') AND cells[-1] = '='
            THEN array_pop_back(cells)
        ELSE cells
    END AS fields
FROM split
