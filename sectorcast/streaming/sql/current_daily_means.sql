-- uses: latest_hourly
SELECT pc_sect, validity_date_and_time::DATE AS v_date, count(screen_temperature) AS hours,
    (round(sum(screen_temperature * 100) / count(screen_temperature)) / 100)::DECIMAL(6, 2)
        AS daily_avg
FROM latest_hourly
WHERE pc_sect IS NOT NULL AND v_date IS NOT NULL
GROUP BY ALL
