SELECT pc_sect, delivered_at AS silent_since,
    lead(delivered_at) OVER (PARTITION BY pc_sect ORDER BY delivered_at) AS resumed_at
FROM (SELECT DISTINCT pc_sect, delivered_at FROM forecast_daily WHERE pc_sect IS NOT NULL)
QUALIFY coalesce(resumed_at, max(delivered_at) OVER ()) >= delivered_at + INTERVAL 48 HOUR
