SELECT delivered_at::DATE AS delivery_date,
    count(*) - count(screen_temperature) AS without_screen_temperature,
    count(*) - count(wind_speed) AS without_wind_speed,
    count(*) - count(visibility) AS without_visibility
FROM forecast_three_hourly
GROUP BY ALL
