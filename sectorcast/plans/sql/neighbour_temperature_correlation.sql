-- uses: located_days, current_daily
WITH places AS (
    SELECT DISTINCT ON (pc_sect) * FROM located_days ORDER BY validity_date DESC
), pairs AS (
    SELECT a.pc_sect AS sector_a, b.pc_sect AS sector_b,
        2 * 6371 * asin(sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * pow(sin(radians(b.longitude - a.longitude) / 2), 2))) AS distance_km
    FROM places a
    JOIN places b ON a.pc_sect < b.pc_sect AND abs(a.latitude - b.latitude) < 0.1
    WHERE distance_km <= 10
), maxima AS (
    SELECT pc_sect, validity_date, max_temperature_day AS high
    FROM current_daily
    WHERE high IS NOT NULL
)
SELECT sector_a, sector_b, distance_km, count(*) AS shared_days,
    if(count(DISTINCT a.high) > 1 AND count(DISTINCT b.high) > 1, corr(a.high, b.high), NULL)
        AS correlation
FROM pairs
JOIN maxima a ON a.pc_sect = sector_a
JOIN maxima b ON b.pc_sect = sector_b AND b.validity_date = a.validity_date
GROUP BY ALL
HAVING shared_days >= 10
