-- uses: forecast_view
SELECT postcode, forecast_issued_at, date,
    24 * (date - forecast_issued_at::DATE) - hour(forecast_issued_at) AS forecast_lead_time_hours
FROM forecast_view
WHERE date IS NOT NULL
