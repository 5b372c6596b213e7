-- uses: current_daily
SELECT pc_sect, validity_date, min_temperature_night, visibility_approx_local_midnight,
    wind_speed_approx_local_midnight
FROM current_daily
WHERE min_temperature_night < 0
    AND (visibility_approx_local_midnight < 1000 OR wind_speed_approx_local_midnight < 11)
