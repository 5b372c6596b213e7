-- uses: located_days
-- Every ordered pair of different sectors that lie within 10 km of each other on a date.
SELECT validity_date, a.pc_sect AS sector_a, b.pc_sect AS sector_b
FROM located_days a
JOIN located_days b USING (validity_date)
WHERE a.pc_sect != b.pc_sect
    AND 2 * 6371 * asin(sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
        * pow(sin(radians(b.longitude - a.longitude) / 2), 2))) <= 10
