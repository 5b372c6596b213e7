-- The members of the dimension; their keys are generated.
SELECT pc_sect AS postcode, point.lat AS latitude, point.lon AS longitude,
    min(1 + (delivered_at >= '2024-03-01')::INT + (delivered_at >= '2024-03-15')::INT)
        AS first_batch
FROM forecast_daily
GROUP BY ALL
