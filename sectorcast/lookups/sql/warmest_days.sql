-- uses: current_daily
SELECT pc_sect, validity_date, max_temperature_day FROM current_daily
