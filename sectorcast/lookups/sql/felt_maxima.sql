-- uses: current_daily
SELECT pc_sect, validity_date,
    ifnull(max_feels_like_temperature_day, max_temperature_day) AS felt_maximum
FROM current_daily
