-- uses: current_daily
SELECT pc_sect, validity_date, min_temperature_night FROM current_daily
