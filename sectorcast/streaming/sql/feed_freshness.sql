SELECT date_trunc('hour', delivered_at) AS delivery_hour, count(*) AS delivered_rows,
    count(*) - count(issued_at) AS undated_rows,
    count(*) FILTER (delivered_at > issued_at + INTERVAL 3 HOUR) AS late_rows,
    floor(max(epoch_us(delivered_at) - epoch_us(issued_at)) / 1e6)::BIGINT AS max_delay_seconds
FROM forecast_hourly
GROUP BY ALL
