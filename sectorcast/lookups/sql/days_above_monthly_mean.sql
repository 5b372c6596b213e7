-- uses: current_daily
SELECT pc_sect, validity_date, max_temperature_day
FROM current_daily
WINDOW same_month AS (PARTITION BY pc_sect, last_day(validity_date))
QUALIFY max_temperature_day * count(max_temperature_day) OVER same_month
    > sum(max_temperature_day) OVER same_month
