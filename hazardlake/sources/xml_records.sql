-- The repeated elements of XML responses, with their fields as a list in the order given here.
-- uses: usable_responses
WITH layouts (feed, tag, names) AS (
    VALUES
        ('earthquakes', 'info', ['eqPt', 'eqLt', 'eqLn', 'magMl', 'jdLoc', 'eqDate', 'tmIssue']),
        ('drought_index', 'item', ['anldt', 'anlrst', 'anlval', 'hjdcd', 'dv']),
        ('fire_index', 'item',
            ['sigucode', 'analdate', 'doname', 'upplocalcd', 'sigun', 'maxi', 'meanavg', 'mini'])
), arrays AS (
    SELECT response_id, names,
        regexp_extract_all(body, format('(?s)<{0}\s*/>|<{0}>.*?</{0}>', tag)) AS elements
    FROM usable_responses
    JOIN layouts USING (feed)
), records AS (
    SELECT response_id, names, unnest(elements) AS record, generate_subscripts(elements, 1) AS pos
    FROM arrays
)
SELECT response_id, pos,
    list_transform(names, lambda name:
        split_part(split_part(record, '<' || name || '>', 2), '</', 1)
            .replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"').replace('&amp;', '&')
    ) AS fields
FROM records
