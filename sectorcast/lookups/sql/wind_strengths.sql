-- uses: wind_readings
SELECT pc_sect, validity_date, time_of_day, wind_speed, wind_speed_category
FROM wind_readings
WHERE is_current
