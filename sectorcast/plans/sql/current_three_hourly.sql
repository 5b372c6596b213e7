SELECT DISTINCT ON (pc_sect, validity_date_and_time)
    pc_sect, validity_date_and_time, screen_temperature AS celsius, wind_speed, visibility
FROM forecast_three_hourly
WHERE pc_sect IS NOT NULL AND validity_date_and_time IS NOT NULL
ORDER BY issued_at DESC, screen_temperature DESC, wind_speed DESC, visibility DESC
