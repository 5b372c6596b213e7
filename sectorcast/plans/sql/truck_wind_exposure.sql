-- uses: current_three_hourly
WITH met AS (
    SELECT trip_id, wind_speed, epoch_us(leave_at - enter_at) AS driven,
        row_number() OVER (PARTITION BY leg_id) = 1 AS opens_leg,
        if(validity_date_and_time IS NULL, 0, epoch_us(
            least(leave_at, validity_date_and_time + INTERVAL 3 HOUR)
            - greatest(enter_at, validity_date_and_time))) AS shared
    FROM (SELECT DISTINCT * FROM truck_legs WHERE high_sided AND enter_at < leave_at) legs
    LEFT JOIN current_three_hourly periods ON periods.pc_sect = legs.pc_sect
        AND validity_date_and_time < leave_at
        AND validity_date_and_time + INTERVAL 3 HOUR > enter_at
)
SELECT trip_id, (sum(driven) FILTER (opens_leg) // 1000000)::BIGINT AS leg_seconds,
    (sum(shared) // 1000000)::BIGINT AS forecast_seconds,
    (sum(if(wind_speed <= 28, 0, shared)) // 1000000)::BIGINT AS risky_seconds,
    max(wind_speed) AS peak_wind_speed
FROM met
GROUP BY trip_id
