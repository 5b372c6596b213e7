SELECT pc_sect, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM forecast_hourly
WHERE pc_sect IS NOT NULL
GROUP BY pc_sect
QUALIFY 100 * estimated_rows >= total_rows
