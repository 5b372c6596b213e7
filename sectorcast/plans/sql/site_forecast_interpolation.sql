-- uses: current_daily
WITH sources AS (
    SELECT site_id, validity_date, max_temperature_day AS high, min_temperature_night AS low,
        if(wind_speed_approx_local_midday >= 0, wind_speed_approx_local_midday, NULL) AS speed,
        2 * 6371 * asin(sqrt(pow(sin(radians(latitude - point.lat) / 2), 2)
            + cos(radians(point.lat)) * cos(radians(latitude))
            * pow(sin(radians(longitude - point.lon) / 2), 2))) AS km,
        1 / pow(greatest(km, 0.1), 2) AS weight
    FROM (FROM company_sites WHERE abs(point.lon) <= 180 AND abs(point.lat) <= 90)
    JOIN (FROM current_daily WHERE abs(longitude) <= 180 AND abs(latitude) <= 90)
        ON latitude BETWEEN point.lat - 0.1 AND point.lat + 0.1
    WHERE km <= 10
)
SELECT site_id, validity_date, count(*) AS sectors,
    sum(weight * high) / sum(weight) FILTER (high IS NOT NULL) AS max_temperature_day,
    sum(weight * low) / sum(weight) FILTER (low IS NOT NULL) AS min_temperature_night,
    sum(weight * speed) / sum(weight) FILTER (speed IS NOT NULL) AS wind_speed_midday
FROM sources
GROUP BY ALL
