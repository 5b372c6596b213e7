-- uses: forecast_view
WITH coded AS (
    SELECT date, weather_description_midday AS by_day, weather_description_midnight AS by_night,
        count(weather_description_midday) OVER (PARTITION BY date, weather_description_midday)
            AS seen
    FROM forecast_view
    WHERE date IS NOT NULL AND weather_code_midday IS NOT NULL AND weather_code_midnight IS NOT NULL
)
SELECT date, sum(if(by_day = by_night, 1, 2)) / count(*) AS daily_instability_index,
    first(by_day ORDER BY seen DESC, by_day) AS main_day_weather
FROM coded
GROUP BY date
