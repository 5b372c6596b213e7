SELECT date_trunc('month', validity_date_and_time)::DATE AS valid_month, count(*) AS rows_before,
    if(valid_month < '2024-03-01',
        count(DISTINCT (pc_sect, validity_date_and_time)),
        count(DISTINCT (pc_sect, validity_date_and_time, issued_at, screen_temperature))
    ) AS rows_after
FROM forecast_hourly
GROUP BY valid_month
