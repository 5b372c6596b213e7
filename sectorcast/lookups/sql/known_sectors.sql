SELECT pc_sect FROM forecast_daily UNION SELECT pc_sect FROM forecast_hourly
