SELECT period, count(*) AS delivered_rows, count(DISTINCT pc_sect) AS sectors,
    count(DISTINCT (pc_sect, validity_date_and_time)) AS sector_hours
FROM (
    SELECT *,
        unnest([strftime(delivered_at, '%Y-%m-%d'), strftime(delivered_at, '%Y-%m'), 'all'])
            AS period
    FROM forecast_hourly
)
WHERE pc_sect IS NOT NULL AND validity_date_and_time IS NOT NULL
GROUP BY period
