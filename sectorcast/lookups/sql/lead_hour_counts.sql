SELECT date_diff('hour', issued_at, validity_date::TIMESTAMP) AS lead_hours, count(*) AS row_count
FROM forecast_daily
GROUP BY ALL
