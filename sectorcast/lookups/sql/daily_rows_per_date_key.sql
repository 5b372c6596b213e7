SELECT strftime(validity_date, '%Y%m%d')::INT AS date_key, count(*) AS row_count
FROM forecast_daily
GROUP BY ALL
