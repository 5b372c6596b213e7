SELECT DISTINCT pc_sect, issued_at FROM forecast_daily
