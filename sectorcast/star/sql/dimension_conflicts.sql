-- uses: current_daily, dim_location, dim_weather_type
SELECT 'location' AS kind, postcode AS natural_key, count(*) AS variants,
    (SELECT count(*) FROM current_daily WHERE pc_sect = postcode) AS affected_forecasts
FROM dim_location
GROUP BY postcode
HAVING count(postcode) > 1
UNION ALL
SELECT 'weather_type', weather_type_code::VARCHAR, count(*),
    (SELECT count(*) FROM current_daily
        WHERE weather_type_code IN (significant_weather_day, significant_weather_night))
FROM dim_weather_type
GROUP BY weather_type_code
HAVING count(weather_type_code) > 1
