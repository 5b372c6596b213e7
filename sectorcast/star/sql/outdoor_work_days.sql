-- uses: forecast_view
SELECT postcode, date, avg_temperature_day, 'Light' AS wind_speed_category,
    weather_description_midday AS weather_description
FROM forecast_view
WHERE date IS NOT NULL AND wind_speed_midday < 11 AND visibility_midday > 10000
    AND regexp_matches(weather_description_midday, 'Clear|Partly Cloudy')
