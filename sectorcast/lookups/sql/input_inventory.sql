SELECT 'forecast_daily' AS table_name, count(*) AS row_count FROM forecast_daily
UNION ALL SELECT 'forecast_hourly', count(*) FROM forecast_hourly
UNION ALL SELECT 'forecast_three_hourly', count(*) FROM forecast_three_hourly
UNION ALL SELECT 'daily_export', count(*) FROM daily_export
UNION ALL SELECT 'company_sites', count(*) FROM company_sites
UNION ALL SELECT 'road_links', count(*) FROM road_links
UNION ALL SELECT 'road_drive_times', count(*) FROM road_drive_times
UNION ALL SELECT 'truck_legs', count(*) FROM truck_legs
