-- uses: current_daily
SELECT pc_sect, validity_date,
    abs(nullif(wind_speed_approx_local_midday, -1) - nullif(wind_speed_approx_local_midnight, -1))
        ::DECIMAL(7, 2) AS speed_shift
FROM current_daily
