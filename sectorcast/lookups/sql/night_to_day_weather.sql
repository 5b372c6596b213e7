-- uses: forecast_view
SELECT weather_description_midnight, weather_description_midday, count(*) AS facts
FROM forecast_view
WHERE weather_code_midday IS NOT NULL AND weather_code_midnight IS NOT NULL
GROUP BY ALL
