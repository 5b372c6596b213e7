-- uses: forecast_view
SELECT season, weather_description_midday AS weather_description,
    wind_category_midday AS wind_speed_category, count(*) AS facts,
    count(DISTINCT postcode) AS sectors
FROM forecast_view
WHERE date IS NOT NULL AND weather_code_midday IS NOT NULL
GROUP BY ALL
