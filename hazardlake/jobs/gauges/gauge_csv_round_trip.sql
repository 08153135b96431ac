-- The gauges with trimmed text, which is all that a trip through CSV may change.
-- uses: finite_gauges
SELECT obs_id, kind, obs_name, river, rel_river, lat, lon, gov_agency, opened_at, first_at, last_at,
    addr, etc_addr, attn_level, warn_level, danger_level, data_key
FROM (
    SELECT * EXCLUDE (kind, obs_name, river, rel_river, gov_agency, addr, etc_addr),
        nullif(regexp_replace(
            COLUMNS('kind|name|river|agency|addr'), '^[[:space:]]+|[[:space:]]+$', '', 'g'
        ), '')
    FROM finite_gauges
)
