-- uses: current_daily, dim_date
SELECT pc_sect, year + (month = 12)::INT AS season_year, season, count(*) AS days,
    (round(sum(high * 100) / count(high)) / 100)::DECIMAL(6, 2) AS mean_max,
    (round(sum(low * 100) / count(low)) / 100)::DECIMAL(6, 2) AS mean_min,
    min(low) AS lowest_min, count(*) FILTER (low < 0) AS frost_nights,
    max(date) FILTER (low < 0) AS last_frost,
    count(*) FILTER (wind_speed_approx_local_midday > 28) AS windy_days
FROM (SELECT *, max_temperature_day AS high, min_temperature_night AS low FROM current_daily)
JOIN dim_date ON date = validity_date
GROUP BY ALL
