-- uses: forecast_view
SELECT postcode,
    (round(sum(delta * 100) / count(delta)) / 100)::DECIMAL(6, 2) AS avg_instability_index,
    count(DISTINCT (weather_code_midday, weather_description_midday))
        FILTER (weather_code_midday IS NOT NULL) AS unique_weather_types_seen,
    max(delta) AS peak_temperature_swing
FROM (SELECT *, past_day_temperature_delta AS delta FROM forecast_view)
GROUP BY postcode
HAVING count(*) >= 4
