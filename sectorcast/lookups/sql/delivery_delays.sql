SELECT * EXCLUDE (point), point.lon AS longitude, point.lat AS latitude,
    ((epoch_us(delivered_at) - epoch_us(issued_at)) * 0.000001)::DECIMAL(18, 6) AS delay_seconds
FROM forecast_three_hourly
