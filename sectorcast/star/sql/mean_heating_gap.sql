-- uses: forecast_view
SELECT sum(18 - max_temperature_day)::DOUBLE / count(max_temperature_day) AS avg_hdd
FROM forecast_view
