-- uses: current_daily
SELECT pc_sect, validity_date,
    (min_temperature_night - min_feels_like_temperature_night)::DECIMAL(7, 2) AS night_chill
FROM current_daily
