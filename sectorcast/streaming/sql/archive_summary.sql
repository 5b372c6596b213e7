SELECT validity_date_and_time::DATE AS v_date,
    count(DISTINCT (pc_sect, validity_date_and_time, issued_at, screen_temperature)) AS stored_rows,
    count(DISTINCT pc_sect) AS sectors, max(issued_at) AS newest_issue
FROM forecast_hourly
GROUP BY ALL
