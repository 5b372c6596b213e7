-- uses: forecast_view
SELECT DISTINCT postcode AS pc_sect, date AS validity_date, weather_description_midday,
    weather_description_midnight
FROM forecast_view
WHERE date IS NOT NULL
