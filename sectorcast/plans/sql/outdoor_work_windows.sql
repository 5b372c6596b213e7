-- uses: current_daily
WITH fit AS (
    SELECT pc_sect, validity_date, wind_speed_approx_local_midday AS speed,
        validity_date - lag(validity_date) OVER (PARTITION BY pc_sect ORDER BY validity_date)
            AS step
    FROM current_daily
    WHERE regexp_matches(significant_weather_type_day, 'Clear|Partly Cloudy')
        AND speed < 11 AND visibility_approx_local_midday > 10000
), runs AS (
    SELECT *, max(validity_date) FILTER (step IS DISTINCT FROM 1)
        OVER (PARTITION BY pc_sect ORDER BY validity_date) AS first_date
    FROM fit
)
SELECT pc_sect, first_date, max(validity_date) AS last_date, count(*)::INT AS days,
    max(speed) AS peak_wind_speed
FROM runs
GROUP BY ALL
HAVING count(*) >= 2
