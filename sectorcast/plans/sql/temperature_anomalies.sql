-- uses: current_daily
SELECT pc_sect, validity_date, max_temperature_day, count(*) OVER fortnight AS baseline_days,
    stddev_samp(max_temperature_day) OVER fortnight AS baseline_stddev,
    (max_temperature_day - avg(max_temperature_day) OVER fortnight) / baseline_stddev AS z_score
FROM current_daily
WHERE max_temperature_day IS NOT NULL
WINDOW fortnight AS (PARTITION BY pc_sect ORDER BY validity_date
    RANGE BETWEEN INTERVAL 14 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
QUALIFY baseline_days >= 7 AND baseline_stddev > 1e-9 AND abs(z_score) > 3 + 1e-12
