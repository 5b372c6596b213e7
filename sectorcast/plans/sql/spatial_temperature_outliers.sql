-- uses: nearby_days, current_daily
SELECT own.pc_sect, own.validity_date, own.max_temperature_day,
    count(other.max_temperature_day) AS neighbours,
    median(other.max_temperature_day::DECIMAL(8, 3)) AS neighbour_median,
    (own.max_temperature_day - neighbour_median)::DECIMAL(8, 3) AS deviation
FROM nearby_days pair
JOIN current_daily own ON own.pc_sect = sector_a AND own.validity_date = pair.validity_date
JOIN current_daily other ON other.pc_sect = sector_b AND other.validity_date = pair.validity_date
GROUP BY 1, 2, 3
HAVING neighbours >= 3 AND abs(deviation) > 5
