-- uses: foggy_nights, directed_roads
WITH RECURSIVE night_trips AS (
    SELECT trip_id, (min(enter_at) + INTERVAL 12 HOUR)::DATE AS night_date,
        first(pc_sect ORDER BY leg_no, leg_id) AS origin,
        last(pc_sect ORDER BY leg_no, leg_id) AS destination
    FROM truck_legs
    GROUP BY trip_id
    HAVING hour(min(enter_at)) NOT BETWEEN 5 AND 20
), affected AS (
    SELECT DISTINCT trip_id, night_date, origin, destination
    FROM night_trips
    JOIN truck_legs USING (trip_id)
    JOIN foggy_nights USING (pc_sect, night_date)
), walks AS (
    SELECT trip_id, night_date, origin AS sector, 0 AS links, 0::BIGINT AS metres FROM affected
    UNION ALL
    SELECT trip_id, walks.night_date, there, links + 1, min(metres + length_m)
    FROM walks
    JOIN directed_roads ON here = sector
    LEFT JOIN foggy_nights behind ON behind.pc_sect = here AND behind.night_date = walks.night_date
    LEFT JOIN foggy_nights ahead ON ahead.pc_sect = there AND ahead.night_date = walks.night_date
    WHERE links < 20 AND (is_lit OR (behind.pc_sect IS NULL AND ahead.pc_sect IS NULL))
    GROUP BY 1, 2, 3, 4
)
SELECT affected.*, min(metres) AS route_m
FROM affected
LEFT JOIN walks ON walks.trip_id = affected.trip_id AND sector = destination
GROUP BY ALL
