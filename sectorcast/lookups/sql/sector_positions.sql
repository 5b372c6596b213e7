SELECT pc_sect, point.lon AS longitude, point.lat AS latitude,
    min(issued_at) AS first_issue, max(issued_at) AS last_issue
FROM forecast_daily
GROUP BY ALL
