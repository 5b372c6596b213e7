-- uses: wind_readings
SELECT time_of_day, wind_speed_category AS old_category,
    if(wind_speed >= 29 AND wind_speed < 30, 'Gale', wind_speed_category) AS new_category,
    count(*) AS readings, count(DISTINCT pc_sect) AS sectors
FROM wind_readings
WHERE is_current
GROUP BY ALL
