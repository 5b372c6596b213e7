-- uses: current_daily
SELECT pc_sect, avg(max_temperature_day - min_temperature_night) AS mean_amplitude
FROM current_daily
GROUP BY ALL
