SELECT DISTINCT ON (pc_sect, validity_date_and_time)
    pc_sect, validity_date_and_time, issued_at, screen_temperature
FROM forecast_hourly
ORDER BY issued_at DESC NULLS LAST, screen_temperature DESC NULLS LAST
