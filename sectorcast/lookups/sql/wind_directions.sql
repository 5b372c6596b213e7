-- uses: wind_readings
SELECT pc_sect, validity_date, time_of_day, bearing AS wind_degrees, wind_direction
FROM wind_readings
WHERE is_current
