-- uses: current_three_hourly
WITH RECURSIVE legs AS (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY leg_no, leg_id) AS place
    FROM (SELECT DISTINCT leg_id, trip_id, leg_no, pc_sect, enter_at, leave_at FROM truck_legs)
    WHERE enter_at < leave_at
), driven AS (
    SELECT DISTINCT trip_id, 0::BIGINT AS done, 0::BIGINT AS slowed, 0::BIGINT AS delay,
        NULL::TIMESTAMP AS planned
    FROM legs
    UNION ALL
    SELECT trip_id, place, slowed + foggy::INT,
        delay + foggy::INT * date_diff('microsecond', enter_at, leave_at), leave_at
    FROM (
        SELECT legs.*, slowed, delay, EXISTS (
            FROM current_three_hourly fog
            WHERE fog.pc_sect = legs.pc_sect AND visibility < 1000
                AND validity_date_and_time < leave_at + to_microseconds(delay)
                AND enter_at + to_microseconds(delay) < validity_date_and_time + INTERVAL 3 HOURS
        ) AS foggy
        FROM driven JOIN legs ON legs.trip_id = driven.trip_id AND place = done + 1
    )
)
SELECT DISTINCT ON (trip_id) trip_id, done AS legs, slowed AS slowed_legs,
    planned AS planned_arrive_at, planned + to_microseconds(delay) AS expected_arrive_at
FROM driven
ORDER BY done DESC
