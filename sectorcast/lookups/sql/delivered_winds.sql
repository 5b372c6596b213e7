-- uses: wind_readings
SELECT pc_sect, validity_date, time_of_day, wind_speed, bearing AS wind_degrees FROM wind_readings
