-- uses: located_days, nearby_days
WITH RECURSIVE windy AS (
    SELECT validity_date, pc_sect, wind_speed_approx_local_midday AS speed,
        row_number() OVER (ORDER BY validity_date, pc_sect) AS id
    FROM located_days
    WHERE speed > 28
), steps AS MATERIALIZED (
    SELECT a.id, b.id AS other
    FROM nearby_days pair
    JOIN windy a ON a.validity_date = pair.validity_date AND a.pc_sect = sector_a
    JOIN windy b ON b.validity_date = pair.validity_date AND b.pc_sect = sector_b
    UNION ALL
    SELECT a.id, b.id
    FROM windy a
    JOIN windy b ON a.pc_sect = b.pc_sect AND abs(a.validity_date - b.validity_date) = 1
), labels(id, episode) USING KEY (id) AS (
    SELECT id, id FROM windy
    UNION ALL
    SELECT other, min(changed.episode)
    FROM labels changed
    JOIN steps USING (id)
    JOIN recurring.labels known ON known.id = other AND changed.episode < known.episode
    GROUP BY other
)
SELECT min(validity_date) AS first_date, arg_min(pc_sect, id) AS first_sect,
    max(validity_date) AS last_date, count(DISTINCT pc_sect) AS sectors, count(*) AS sector_days,
    max(speed) AS peak_wind_speed
FROM windy
JOIN labels USING (id)
GROUP BY episode
