-- The gauges, with NaN and infinity as null.
SELECT * REPLACE (
    CASE WHEN isfinite(lat) THEN lat END AS lat,
    CASE WHEN isfinite(lon) THEN lon END AS lon,
    CASE WHEN isfinite(attn_level) THEN attn_level END AS attn_level,
    CASE WHEN isfinite(warn_level) THEN warn_level END AS warn_level,
    CASE WHEN isfinite(danger_level) THEN danger_level END AS danger_level
)
FROM gauges
