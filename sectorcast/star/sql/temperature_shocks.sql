-- uses: forecast_view
SELECT date::TIMESTAMP AS date_x, postcode, avg_temperature_day, past_day_temperature_delta
FROM forecast_view
WHERE past_day_temperature_delta > 3.5
