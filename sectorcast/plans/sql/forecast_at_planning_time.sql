-- uses: ranked_daily
SELECT leg_id,
    first(issued_at ORDER BY standing) FILTER (delivered_at <= planned_at) AS known_issued_at,
    first(wind_speed_approx_local_midday ORDER BY standing) FILTER (delivered_at <= planned_at)
        AS known_wind_speed,
    first(issued_at ORDER BY standing) AS final_issued_at,
    first(wind_speed_approx_local_midday ORDER BY standing) AS final_wind_speed
FROM (SELECT DISTINCT * FROM truck_legs) legs
LEFT JOIN ranked_daily issues ON issues.pc_sect = legs.pc_sect AND validity_date = enter_at::DATE
GROUP BY leg_id
