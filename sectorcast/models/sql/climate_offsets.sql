-- uses: current_daily
WITH departures AS (
    SELECT pc_sect, max_temperature_day - min_temperature_night AS day_range,
        wind_speed_approx_local_midday AS speed,
        max_temperature_day - avg(max_temperature_day) OVER same_date AS warmth,
        day_range - avg(day_range) OVER same_date AS spread,
        speed - avg(speed) OVER same_date AS wind
    FROM current_daily
    WHERE day_range IS NOT NULL AND speed IS NOT NULL
    WINDOW same_date AS (PARTITION BY validity_date)
)
SELECT pc_sect, avg(warmth) AS warmth_offset, avg(spread) AS range_offset, avg(wind) AS wind_offset
FROM departures
GROUP BY pc_sect
HAVING count(*) >= 14
