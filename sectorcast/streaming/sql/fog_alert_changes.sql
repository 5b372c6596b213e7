-- uses: ranked_daily
WITH issues AS (
    SELECT *, CASE
        WHEN visibility_approx_local_midnight < 500 AND wind_speed_approx_local_midnight < 11 THEN 2
        ELSE ((visibility_approx_local_midnight < 1000) IS TRUE)::INT
    END AS level
    FROM ranked_daily
), moments AS (
    SELECT DISTINCT pc_sect, validity_date, delivered_at,
        min(standing) OVER (PARTITION BY pc_sect, validity_date ORDER BY delivered_at) AS standing
    FROM issues
)
SELECT pc_sect, validity_date, moments.delivered_at, lag(level, 1, 0) OVER arrival AS old_level,
    level AS new_level, issued_at
FROM moments
JOIN issues USING (pc_sect, validity_date, standing)
WINDOW arrival AS (PARTITION BY pc_sect, validity_date ORDER BY moments.delivered_at)
QUALIFY old_level != new_level
