-- uses: current_daily, known_temperatures
-- Least squares on two inputs has a closed form in their covariances.
WITH days AS (
    SELECT forecast.pc_sect, validity_date,
        max_temperature_day AS high, min_temperature_night AS low,
        count(celsius) AS readings, avg(celsius) AS y
    FROM current_daily forecast
    LEFT JOIN known_temperatures hourly
        ON hourly.pc_sect = forecast.pc_sect AND valid_at::DATE = validity_date
    WHERE high IS NOT NULL AND low IS NOT NULL
    GROUP BY ALL
), fit AS (
    SELECT count(*) AS training_rows, var_pop(high) AS hh, var_pop(low) AS ll,
        covar_pop(high, low) AS hl, covar_pop(high, y) AS hy, covar_pop(low, y) AS ly,
        if(hh * ll - hl * hl > 1e-9, hh * ll - hl * hl, NULL) AS determinant,
        (ll * hy - hl * ly) / determinant AS per_high, (hh * ly - hl * hy) / determinant AS per_low,
        avg(y) - per_high * avg(high) - per_low * avg(low) AS intercept
    FROM days
    WHERE readings >= 24
)
SELECT pc_sect, validity_date, high AS max_temperature_day, low AS min_temperature_night,
    (SELECT intercept + per_high * high + per_low * low FROM fit) AS estimated_mean,
    (SELECT training_rows FROM fit) AS training_rows
FROM days
WHERE readings = 0
