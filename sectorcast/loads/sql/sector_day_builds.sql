-- uses: ranked_daily
-- A build of the sector-day facts from scratch, from the rows delivered before each of five times.
WITH cutoffs AS (
    SELECT unnest(['2024-02-27', '2024-03-01', '2024-03-15', '2024-03-25', 'infinity'])::TIMESTAMP
        AS cutoff
), days AS (
    SELECT DISTINCT ON (cutoff, pc_sect, validity_date)
        cutoff, pc_sect, validity_date, issued_at, max_temperature_day, min_temperature_night
    FROM ranked_daily
    JOIN cutoffs ON delivered_at < cutoff
    WHERE pc_sect IS NOT NULL AND validity_date IS NOT NULL
    ORDER BY standing
), temperatures AS (
    SELECT DISTINCT ON (cutoff, pc_sect, validity_date_and_time)
        cutoff, pc_sect, validity_date_and_time::DATE AS validity_date, screen_temperature AS t
    FROM forecast_hourly
    JOIN cutoffs ON delivered_at < cutoff
    ORDER BY issued_at DESC, screen_temperature DESC
), means AS (
    SELECT cutoff, pc_sect, validity_date,
        (round(sum(t * 100) / count(t)) / 100)::DECIMAL(6, 2) AS avg_temperature_day
    FROM temperatures
    GROUP BY ALL
)
SELECT *,
    coalesce(abs(avg_temperature_day - lag(avg_temperature_day) OVER by_date),
        0 * avg_temperature_day)::DECIMAL(6, 2) AS past_day_temperature_delta
FROM days
LEFT JOIN means USING (cutoff, pc_sect, validity_date)
WINDOW by_date AS (PARTITION BY cutoff, pc_sect ORDER BY validity_date)
