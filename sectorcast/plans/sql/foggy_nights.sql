-- uses: current_daily
SELECT pc_sect, validity_date AS night_date,
    visibility_approx_local_midnight AS visibility_midnight,
    if(visibility_midnight < 500 AND wind_speed_approx_local_midnight < 11, 2, 1) AS fog_level
FROM current_daily
WHERE visibility_midnight < 1000
