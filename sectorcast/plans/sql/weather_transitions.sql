-- uses: current_daily, dim_date
SELECT *, transitions / sum(transitions) OVER (PARTITION BY season, from_code) AS probability
FROM (
    SELECT season, today.significant_weather_day AS from_code,
        tomorrow.significant_weather_day AS to_code, count(*) AS transitions
    FROM current_daily today
    JOIN dim_date ON date = today.validity_date
    JOIN current_daily tomorrow
        ON tomorrow.pc_sect = today.pc_sect AND tomorrow.validity_date = today.validity_date + 1
    WHERE from_code IS NOT NULL AND to_code IS NOT NULL
    GROUP BY ALL
)
