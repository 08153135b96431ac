-- Stations as last landed, with their first creation time, and the stored ones that did not land.
-- uses: feed_records
WITH landed AS (
    SELECT f[1].text AS stn_id,
        TRY_CAST(f[2].plain AS DECIMAL(10, 7)) AS lon,
        TRY_CAST(f[3].plain AS DECIMAL(10, 7)) AS lat,
        f[4].text AS stn_sp,
        TRY_CAST(f[5].plain AS DECIMAL(5, 2)) AS ht_m,
        TRY_CAST(f[6].plain AS DECIMAL(5, 2)) AS ht_pa,
        TRY_CAST(f[7].plain AS DECIMAL(3, 2)) AS ht_ta,
        TRY_CAST(f[8].plain AS DECIMAL(4, 2)) AS ht_wd,
        TRY_CAST(f[9].plain AS DECIMAL(3, 2)) AS ht_rn,
        f[10].text AS stn_ad,
        f[11].text AS stn_ko,
        nullif(array_to_string(tail[:-4], ' '), '') AS stn_en,
        tail[-3] AS fct_id, tail[-2] AS law_id, tail[-1] AS basin_cd,
        run_at AS data_key,
        coalesce(stored.created_at, min(run_at) OVER station) AS created_at,
        run_at AS updated_at
    FROM (
        SELECT *, if(len(f) >= 15, list_transform(f[12:], lambda x: x.text), NULL) AS tail
        FROM feed_records
        WHERE feed = 'station_list' AND accepted AND len(f) >= 11
    )
    LEFT JOIN weather_stations stored ON stored.stn_id = f[1].text
    WINDOW station AS (PARTITION BY f[1].text)
    QUALIFY row_number() OVER (station ORDER BY run_at DESC, response_id DESC, pos DESC) = 1
)
SELECT * FROM landed
UNION ALL
SELECT * FROM weather_stations ANTI JOIN landed USING (stn_id)
