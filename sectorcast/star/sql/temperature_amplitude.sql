-- uses: forecast_view
SELECT postcode, date, max_temperature_day, min_temperature_night,
    (max_temperature_day - min_temperature_night)::DECIMAL(7, 2) AS temp_amplitude
FROM forecast_view
WHERE date IS NOT NULL
