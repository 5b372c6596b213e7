-- uses: current_daily
WITH nights AS (
    SELECT pc_sect, validity_date, min_temperature_night,
        count(*) FILTER (min_temperature_night > 5) OVER (PARTITION BY pc_sect
            ORDER BY validity_date RANGE INTERVAL 2 DAY PRECEDING) = 3 AS is_mild
    FROM current_daily
), places AS (
    SELECT *, max(if(is_mild, validity_date, '-infinity')) OVER so_far
        > max(if(min_temperature_night < 0, validity_date, '-infinity')) OVER so_far AS is_outside
    FROM nights
    WINDOW so_far AS (PARTITION BY pc_sect ORDER BY validity_date)
), moves AS (
    SELECT * FROM places
    WINDOW by_date AS (PARTITION BY pc_sect ORDER BY validity_date)
    QUALIFY is_outside != lag(is_outside, 1, false) OVER by_date
)
SELECT pc_sect, validity_date, if(is_outside, 'open_ground', 'greenhouse') AS destination,
    (count(*) OVER (PARTITION BY pc_sect ORDER BY validity_date))::INT AS move_no,
    min_temperature_night
FROM moves
