SELECT pc_sect, validity_date, count(DISTINCT issued_at) AS issues FROM forecast_daily GROUP BY ALL
