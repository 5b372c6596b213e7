-- uses: forecast_view
SELECT date, postcode, past_day_temperature_delta FROM forecast_view WHERE date IS NOT NULL
