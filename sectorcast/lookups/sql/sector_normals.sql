-- uses: current_daily
SELECT pc_sect, round(sum(metres) / count(metres))::DECIMAL(6, 0) AS mean_visibility,
    (round(sum(speed * 100) / (10 * count(speed))) / 10)::DECIMAL(6, 1) AS mean_wind_speed,
    (round(sum(high * 100) / count(high)) / 100)::DECIMAL(6, 2) AS mean_maximum
FROM (
    SELECT pc_sect, nullif(nullif(visibility_approx_local_midday, -1), 999999) AS metres,
        nullif(wind_speed_approx_local_midday, -1) AS speed, max_temperature_day AS high
    FROM current_daily
)
GROUP BY ALL
