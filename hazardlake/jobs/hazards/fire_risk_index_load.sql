-- The fire risk per district with its province's map code.
-- uses: feed_records, province_codes
SELECT f[1].text AS sigucode, f[2].dashed_hour AS analdate, doname,
    f[4].text AS upplocalcd, f[5].text AS sigun,
    TRY_CAST(f[6].whole AS INT) AS maxi,
    TRY_CAST(f[7].whole AS INT) AS meanavg,
    TRY_CAST(f[8].whole AS INT) AS mini,
    code AS iso_3166_code, run_at AS data_key, analdate AS created_at, run_at AS updated_at
FROM (
    SELECT *, if(f[3].text = '전북특별자치도', '전라북도', f[3].text) AS doname
    FROM feed_records
    WHERE feed = 'fire_index' AND accepted
)
LEFT JOIN province_codes ON sheet = 'iso' AND region_name = doname
