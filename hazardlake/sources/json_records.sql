-- The non-null records of JSON responses, with their fields as a list in the order given here.
-- uses: usable_responses
WITH layouts (feed, path, names) AS (
    VALUES
        ('rain_gauges', '$.content',
            ['rfobscd', 'obsnm', 'agcnm', 'lat', 'lon', 'addr', 'etcaddr']),
        ('level_gauges', '$.content',
            ['wlobscd', 'obsnm', 'agcnm', 'lat', 'lon', 'attwl', 'wrnwl', 'almwl']),
        ('rain_gauge_detail', '$.list', ['obscd', 'bbsnnm', 'opendt', 'hrdtstart', 'hrdtend']),
        ('level_gauge_detail', '$.list',
            ['wlobscd', 'bbsncd', 'obsopndt', 'sistartobsdh', 'siendobsdh', 'rivnm']),
        ('rain_readings', '$.content', ['rfobscd', 'ymdhm', 'rf']),
        ('level_readings', '$.content', ['wlobscd', 'ymdhm', 'wl', 'fw']),
        ('provider_forecast', '$.forecast.forecastday',
            ['date', 'day.maxtemp_c', 'day.mintemp_c', 'day.avgtemp_c', 'day.maxwind_kph',
                'day.totalprecip_mm', 'day.avghumidity', 'day.condition.text']),
        ('flood_notices', '$.content',
            ['no', 'sttnm', 'ancdt', 'ancnm', 'kind', 'obsnm', 'rvrnm', 'sttcurdt', 'sttcurhgt',
                'sttcursealvl', 'wrnaranm']),
        ('emergency_messages', '$.body',
            ['SN', 'CRT_DT', 'RCPTN_RGN_NM', 'EMRG_STEP_NM', 'DST_SE_NM', 'MSG_CN'])
), arrays AS (
    SELECT response_id, names, TRY_CAST(json_extract(document, path) AS JSON[]) AS elements
    FROM (SELECT *, TRY_CAST(body AS JSON) AS document FROM usable_responses)
    JOIN layouts USING (feed)
    WHERE feed <> 'flood_notices' OR json_extract_string(document, '$.code') IS DISTINCT FROM '990'
), records AS (
    SELECT response_id, names, unnest(elements) AS record, generate_subscripts(elements, 1) AS pos
    FROM arrays
)
SELECT response_id, pos,
    list_transform(names, lambda name: json_extract_string(record, '$.' || name)) AS fields
FROM records
WHERE json_type(record) = 'OBJECT'
