-- uses: current_three_hourly
SELECT validity_date_and_time, count(*) AS sectors,
    count(*) FILTER (visibility < 1000) AS low_sectors, min(visibility) AS worst_visibility,
    first(pc_sect ORDER BY visibility, pc_sect) AS worst_sect
FROM current_three_hourly
WHERE visibility >= 0
GROUP BY ALL
