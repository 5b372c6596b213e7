-- uses: wind_readings
SELECT pc_sect, wind_direction,
    count(*) FILTER (wind_speed_category = 'Light') AS light,
    count(*) FILTER (wind_speed_category = 'Moderate') AS moderate,
    count(*) FILTER (wind_speed_category = 'Strong') AS strong,
    count(*) FILTER (wind_speed_category = 'Gale') AS gale,
    count(*) / sum(count(*)) OVER (PARTITION BY pc_sect) AS share
FROM wind_readings
WHERE is_current
GROUP BY pc_sect, wind_direction
