SELECT validity_date_and_time::DATE AS v_date, count(*) AS row_count
FROM forecast_hourly
GROUP BY ALL
