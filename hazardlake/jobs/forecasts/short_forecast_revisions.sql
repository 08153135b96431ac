-- The series of issued temperatures per region and valid time, and its steps.
WITH issues AS (
    SELECT *
    FROM short_forecasts
    WHERE ta <> -99
    QUALIFY row_number() OVER (PARTITION BY reg_id, tm_ef, tm_fc ORDER BY data_key DESC, ta DESC) = 1
), series AS (
    SELECT reg_id, tm_ef, list(ta ORDER BY tm_fc) AS temps FROM issues GROUP BY ALL
)
SELECT reg_id, tm_ef, len(temps) AS issue_count, temps[1] AS first_ta, temps[-1] AS last_ta,
    len(list_filter(steps, lambda step: step > 0)) AS revision_count,
    list_max(steps) AS largest_step
FROM (
    SELECT *, list_transform(temps[2:], lambda ta, n: abs(ta::BIGINT - temps[n])) AS steps
    FROM series
)
