-- uses: current_daily
WITH paired AS (
    SELECT pc_sect, unnest([1, 2, 3]) AS pair,
        unnest([wind_speed_approx_local_midday, wind_speed_approx_local_midnight,
            max_temperature_day - min_temperature_night]) AS x,
        unnest([max_temperature_day - max_feels_like_temperature_day,
            visibility_approx_local_midnight, visibility_approx_local_midday]) AS y
    FROM current_daily
), coefficients AS (
    SELECT pc_sect, pair, corr(x, y) AS r
    FROM paired
    WHERE x IS NOT NULL AND y IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 3 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1
)
SELECT pc_sect, days, max(r) FILTER (pair = 1) AS wind_chill_corr,
    max(r) FILTER (pair = 2) AS wind_visibility_corr,
    max(r) FILTER (pair = 3) AS amplitude_visibility_corr
FROM (SELECT pc_sect, count(*) AS days FROM current_daily GROUP BY ALL)
LEFT JOIN coefficients USING (pc_sect)
GROUP BY ALL
