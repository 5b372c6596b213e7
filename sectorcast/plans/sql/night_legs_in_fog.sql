-- uses: foggy_nights
SELECT DISTINCT leg_id, trip_id, fog.*
FROM truck_legs legs
JOIN foggy_nights fog
    ON fog.pc_sect = legs.pc_sect AND night_date = (enter_at + INTERVAL 12 HOUR)::DATE
WHERE hour(enter_at) >= 21 OR hour(enter_at) < 5
