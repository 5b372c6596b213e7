-- uses: current_daily, dim_date
SELECT year, quarter, month, day, count(*) AS sectors
FROM current_daily
JOIN dim_date ON date = validity_date
GROUP BY ALL
