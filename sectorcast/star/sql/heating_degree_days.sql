-- uses: forecast_view
SELECT postcode, date, greatest(18 - max_temperature_day, 0)::DECIMAL(7, 2) AS heating_degree_days,
    past_day_temperature_delta
FROM forecast_view
WHERE date IS NOT NULL
