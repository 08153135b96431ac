-- Every record of every usable response. f[n] is its n-th field, read in each of the ways that
-- some feed needs; a reading that does not apply is null.
-- uses: usable_responses, data_lines, json_records, xml_records
WITH records AS (
    SELECT response_id, pos, fields FROM data_lines
    UNION ALL SELECT * FROM json_records
    UNION ALL SELECT * FROM xml_records
), trimmed AS (
    SELECT response_id, pos,
        list_transform(fields, lambda x: {
            'raw': x, 'text': nullif(trim(x, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '')
        }) AS fields
    FROM records
)
SELECT r.* EXCLUDE (body, status), pos,
    list_transform(fields, lambda x: {
        'raw': x.raw,
        'text': x.text,
        'whole': TRY_CAST(regexp_extract(x.text, '^([+-]?\d+)(\.0*)?$', 1) AS BIGINT),
        'plain': nullif(regexp_extract(x.text, '^[+-]?(\d+\.?\d*|\.\d+)$'), ''),
        'degrees': CASE WHEN regexp_full_match(x.text, '\d+-\d+-\d+') THEN
            TRY_CAST(split_part(x.text, '-', 1) AS DOUBLE)
            + TRY_CAST(split_part(x.text, '-', 2) AS DOUBLE) / 60
            + TRY_CAST(split_part(x.text, '-', 3) AS DOUBLE) / 3600 END,
        'to_day': try_strptime(regexp_extract(x.text, '^\d{8}$'), '%Y%m%d'),
        'to_hour': try_strptime(regexp_extract(x.text, '^\d{10}$'), '%Y%m%d%H'),
        'to_minute': try_strptime(regexp_extract(x.text, '^\d{12}$'), '%Y%m%d%H%M'),
        'to_second': try_strptime(regexp_extract(x.text, '^\d{14}$'), '%Y%m%d%H%M%S'),
        'dashed_day': try_strptime(regexp_extract(x.text, '^\d{4}-\d\d-\d\d$'), '%Y-%m-%d'),
        'dashed_hour': try_strptime(regexp_extract(x.text, '^\d{4}-\d\d-\d\d \d\d$'), '%Y-%m-%d %H')
    }) AS f
FROM trimmed
JOIN usable_responses r USING (response_id)
