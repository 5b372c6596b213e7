-- uses: forecast_view
SELECT DISTINCT postcode, date, COLUMNS('^(max|min|visibility|wind_direction|wind_speed)_')
FROM forecast_view
