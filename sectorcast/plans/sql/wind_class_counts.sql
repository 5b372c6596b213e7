-- uses: wind_readings
SELECT time_of_day, wind_direction, wind_speed_category, count(*) AS readings
FROM wind_readings
GROUP BY ALL
