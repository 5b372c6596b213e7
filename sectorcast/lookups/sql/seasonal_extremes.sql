-- uses: current_daily, dim_date
SELECT season, max(max_temperature_day) AS highest, min(min_temperature_night) AS lowest
FROM current_daily
JOIN dim_date ON date = validity_date
GROUP BY ALL
