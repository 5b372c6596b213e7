SELECT pc_sect, validity_date, issued_at FROM forecast_daily GROUP BY 1, 2, 3 HAVING count(*) > 1
