-- uses: latest_hourly
-- Dividing whole hundredths keeps an exact half exact, which averaging doubles would not.
SELECT validity_date_and_time::DATE AS v_date, pc_sect,
    (round(sum(screen_temperature * 100) / count(screen_temperature)) / 100)::DECIMAL(6, 2)
        AS daily_avg
FROM latest_hourly
GROUP BY ALL
