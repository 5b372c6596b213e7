-- uses: located_days, nearby_days
WITH RECURSIVE foggy AS (
    SELECT validity_date, pc_sect, visibility_approx_local_midnight AS visibility
    FROM located_days
    WHERE visibility < 1000
), steps AS MATERIALIZED (
    SELECT pair.*
    FROM nearby_days pair
    JOIN foggy ON foggy.validity_date = pair.validity_date AND pc_sect = sector_b
), reached AS (
    SELECT validity_date, pc_sect, pc_sect AS origin FROM foggy
    UNION
    SELECT steps.validity_date, sector_b, origin
    FROM reached
    JOIN steps ON steps.validity_date = reached.validity_date AND sector_a = pc_sect
    WHERE origin < sector_b
)
SELECT validity_date, pc_sect, zone_sect, count(*) OVER in_zone AS zone_size,
    min(visibility) OVER in_zone AS zone_min_visibility
FROM (SELECT validity_date, pc_sect, min(origin) AS zone_sect FROM reached GROUP BY ALL)
JOIN foggy USING (validity_date, pc_sect)
WINDOW in_zone AS (PARTITION BY validity_date, zone_sect)
