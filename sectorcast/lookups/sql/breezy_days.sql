-- uses: wind_readings
SELECT pc_sect, validity_date, wind_speed AS wind_speed_approx_local_midday
FROM wind_readings
WHERE is_current AND time_of_day = 'midday' AND wind_speed_category = 'Moderate'
