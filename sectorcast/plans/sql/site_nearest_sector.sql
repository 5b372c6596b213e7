WITH sites AS (
    SELECT site_id, point.lon AS longitude, point.lat AS latitude
    FROM company_sites
    WHERE abs(longitude) <= 180 AND abs(latitude) <= 90
), sectors AS (
    SELECT DISTINCT pc_sect AS nearest_sect, point.lon AS longitude, point.lat AS latitude
    FROM forecast_daily
    WHERE pc_sect IS NOT NULL AND abs(longitude) <= 180 AND abs(latitude) <= 90
), closest AS (
    SELECT DISTINCT ON (site_id) site_id, nearest_sect,
        2 * 6371 * asin(sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * pow(sin(radians(b.longitude - a.longitude) / 2), 2))) AS distance_km
    FROM sites a
    JOIN sectors b ON b.latitude BETWEEN a.latitude - 0.25 AND a.latitude + 0.25
    WHERE distance_km <= 25
    ORDER BY distance_km, nearest_sect
)
SELECT site_id, nearest_sect, distance_km, coalesce(nearest_sect = pc_sect, false) AS matches_typed
FROM company_sites
LEFT JOIN closest USING (site_id)
