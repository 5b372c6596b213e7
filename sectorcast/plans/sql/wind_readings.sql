-- uses: ranked_daily
-- Both wind readings of every daily row, with their classes.
SELECT pc_sect, validity_date, time_of_day, standing,
    standing = 1 AND pc_sect IS NOT NULL AND validity_date IS NOT NULL AS is_current,
    if(at_noon, wind_speed_approx_local_midday, wind_speed_approx_local_midnight) AS wind_speed,
    if(at_noon, wind_direction_approx_local_midday, wind_direction_approx_local_midnight)
        AS bearing,
    CASE
        WHEN bearing IS NULL THEN 'Unknown'
        WHEN bearing NOT BETWEEN 0 AND 360 THEN 'N'
        ELSE ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW'][round(bearing / 45)::INT % 8 + 1]
    END AS wind_direction,
    CASE
        WHEN wind_speed IS NULL OR wind_speed > 49 OR (wind_speed > 28 AND wind_speed < 29)
            THEN 'Gale'
        ELSE ['Light', 'Moderate', 'Strong'][1 + (wind_speed >= 11)::INT + (wind_speed >= 29)::INT]
    END AS wind_speed_category
FROM (
    SELECT *, unnest(['midday', 'midnight']) AS time_of_day, unnest([true, false]) AS at_noon
    FROM ranked_daily
)
