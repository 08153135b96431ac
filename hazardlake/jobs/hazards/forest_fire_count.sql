-- The second footer cell of the Tab02 table, from each year's latest page that has one.
-- uses: usable_responses
SELECT office_id, year,
    TRY_CAST(
        split_part(split_part(body, 'id="Tab02"', 2), '</div>', 1)
            .split_part('<tfoot', 2).split_part('</tr>', 1).split_part('</td>', 2)
            .regexp_replace('<[^>]*>', '', 'g').regexp_extract('^\s*([+-]?\d+)(\.0*)?\s*$', 1)
        AS BIGINT
    ) AS frfire,
    run_at AS updated_at
FROM usable_responses
WHERE feed = 'fire_page' AND accepted AND year IS NOT NULL AND frfire IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY office_id, year ORDER BY run_at DESC, response_id DESC) = 1
