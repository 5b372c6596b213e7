-- uses: wind_readings
SELECT pc_sect, validity_date, time_of_day, wind_speed, wind_speed_category, wind_direction
FROM wind_readings
WHERE is_current AND wind_speed_category IN ('Strong', 'Gale')
