-- The members of the dimension; their keys are generated.
SELECT pc_sect AS postcode, point.lat AS latitude, point.lon AS longitude
FROM forecast_daily
GROUP BY ALL
