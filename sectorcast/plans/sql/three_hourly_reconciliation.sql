-- uses: latest_hourly, current_three_hourly
SELECT pc_sect, validity_date_and_time::DATE AS v_date,
    count(fine) AS hourly_values, count(coarse) AS three_hourly_values,
    (round(sum(fine * 100) / count(fine)) / 100)::DECIMAL(6, 2) AS hourly_mean,
    (round(sum(coarse * 100) / count(coarse)) / 100)::DECIMAL(6, 2) AS three_hourly_mean,
    (hourly_mean - three_hourly_mean)::DECIMAL(7, 2) AS difference,
    coalesce(hourly_mean, three_hourly_mean) AS best_mean
FROM (
    SELECT pc_sect, validity_date_and_time, screen_temperature AS fine FROM latest_hourly
    UNION ALL BY NAME
    SELECT pc_sect, validity_date_and_time, celsius AS coarse FROM current_three_hourly
)
WHERE pc_sect IS NOT NULL AND validity_date_and_time IS NOT NULL
GROUP BY 1, 2
