-- The sum of cells 2 to 12 in the first body row of each year's latest dust table.
-- uses: usable_responses
SELECT office_id, year,
    split_part(split_part(body, 'id="pm10-stat"', 2), '</table>', 1)
        .split_part('<tbody', 2).split_part('</tr>', 1).string_split('</td>').list_slice(2, 12)
        .list_transform(lambda cell: regexp_replace(cell, '<[^>]*>', '', 'g')
            .regexp_extract('^\s*([+-]?\d+)(\.0*)?\s*$', 1))
        .list_transform(lambda cell: TRY_CAST(cell AS BIGINT))
        .list_append(0).list_sum()::BIGINT AS dust,
    run_at AS updated_at
FROM usable_responses
WHERE feed = 'dust_page' AND latest_of_subject AND year IS NOT NULL
