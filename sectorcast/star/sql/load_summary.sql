-- uses: forecast_view
SELECT count(*) AS total_rows, count(nullif(past_day_temperature_delta, 0)) AS rows_with_change
FROM forecast_view
