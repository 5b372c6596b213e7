-- uses: held_out_forecasts
SELECT pc_sect, validity_date, fog FROM held_out_forecasts WHERE fog IS NOT NULL
