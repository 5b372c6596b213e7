-- uses: daily_mean_temperature
SELECT days.pc_sect, validity_date, daily_avg, lag(daily_avg) OVER by_date AS prev_avg,
    CASE
        WHEN daily_avg IS NULL THEN NULL
        WHEN prev_avg IS NULL THEN 0
        ELSE abs(daily_avg - prev_avg)
    END::DECIMAL(6, 2) AS past_day_temperature_delta
FROM (SELECT DISTINCT pc_sect, validity_date FROM forecast_daily) days
LEFT JOIN daily_mean_temperature means ON means.pc_sect = days.pc_sect AND v_date = validity_date
WINDOW by_date AS (PARTITION BY days.pc_sect ORDER BY validity_date NULLS LAST)
