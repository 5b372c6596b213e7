-- uses: forecast_view
SELECT date,
    (round(sum(chill * 100) / (10 * count(chill))) / 10)::DECIMAL(6, 1) AS daily_chill_factor
FROM (SELECT date, max_temperature_day - max_feels_like_temperature_day AS chill FROM forecast_view)
WHERE date IS NOT NULL
GROUP BY date
