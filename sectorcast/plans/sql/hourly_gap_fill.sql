-- uses: known_temperatures
WITH holes AS (
    SELECT pc_sect, valid_at AS known_before, lead(valid_at) OVER in_order AS known_after,
        (celsius * 100)::BIGINT AS a, (lead(celsius) OVER in_order * 100)::BIGINT AS b
    FROM known_temperatures
    WINDOW in_order AS (PARTITION BY pc_sect ORDER BY valid_at)
), clock_hours AS (
    SELECT *, unnest(range(
        date_trunc('hour', known_before) + INTERVAL 1 HOUR, known_after, INTERVAL 1 HOUR)) AS filled
    FROM holes
    WHERE known_after <= known_before + INTERVAL 13 HOUR
)
SELECT pc_sect, filled AS validity_date_and_time,
    (round((a * epoch_us(known_after - filled) + b * epoch_us(filled - known_before))
        / epoch_us(known_after - known_before)) / 100)::DECIMAL(6, 2) AS filled_temperature,
    known_before, known_after
FROM clock_hours
