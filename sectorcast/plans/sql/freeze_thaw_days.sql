-- uses: current_daily
SELECT pc_sect, validity_date, min_temperature_night, max_temperature_day,
    (max_temperature_day - min_temperature_night)::DECIMAL(7, 2) AS temp_amplitude,
    count(*) OVER (PARTITION BY pc_sect ORDER BY validity_date) AS cycles_so_far
FROM current_daily
WHERE min_temperature_night < 0 AND max_temperature_day > 0
