-- uses: current_daily
SELECT pc_sect, validity_date, max_temperature_day, min_temperature_night
FROM current_daily
WHERE month(validity_date) NOT BETWEEN 3 AND 11
