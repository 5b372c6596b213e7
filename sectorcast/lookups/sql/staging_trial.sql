SELECT 'staging_daily_weather' AS table_name, count(*) AS row_count FROM forecast_daily
UNION ALL SELECT 'staging_hourly_weather', count(*) FROM forecast_hourly
