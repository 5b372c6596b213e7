-- uses: wind_readings
SELECT wind_direction, wind_speed_category, count(*) FILTER (is_current) AS readings
FROM wind_readings
GROUP BY ALL
