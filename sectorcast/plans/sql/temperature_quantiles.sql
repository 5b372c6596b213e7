-- uses: known_temperatures
SELECT date_trunc('month', valid_at)::DATE AS valid_month, hour(valid_at)::INT AS hour_of_day,
    count(*) AS readings, quantile_disc(celsius, 0.05) AS p05, quantile_disc(celsius, 0.5) AS p50,
    quantile_disc(celsius, 0.95) AS p95
FROM known_temperatures
GROUP BY ALL
