-- uses: current_daily
SELECT pc_sect AS postcode, validity_date AS date, max_temperature_day AS high,
    min_temperature_night AS low, (0.5 * (high + low))::DECIMAL(7, 3) AS midpoint
FROM current_daily
