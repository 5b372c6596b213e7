-- uses: current_daily, temperature_delta
SELECT pc_sect, validity_date, min_temperature_night, max_temperature_day, daily_avg,
    min_temperature_night <= daily_avg AND daily_avg <= max_temperature_day AS feeds_agree
FROM current_daily
JOIN temperature_delta USING (pc_sect, validity_date)
