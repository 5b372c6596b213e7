SELECT * EXCLUDE (point, delivered_at), point.lon AS longitude, point.lat AS latitude
FROM (FROM forecast_three_hourly UNION ALL BY NAME FROM forecast_hourly)
