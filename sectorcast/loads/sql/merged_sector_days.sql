-- uses: sector_day_builds
WITH states AS (
    SELECT *, (dense_rank() OVER (ORDER BY cutoff))::INT AS batch,
        (issued_at, max_temperature_day, min_temperature_night, avg_temperature_day,
            past_day_temperature_delta) AS state
    FROM sector_day_builds
    WHERE cutoff >= '2024-03-01'
), changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY pc_sect, validity_date ORDER BY batch)
)
SELECT DISTINCT ON (pc_sect, validity_date)
    * EXCLUDE (cutoff, batch, state), batch AS last_changed_batch
FROM changes
ORDER BY batch DESC
