-- uses: forecast_view
SELECT postcode, date, visibility_midnight, wind_speed_midnight,
    if(visibility_midnight < 500 AND wind_speed_midnight < 11, 2, 1) AS fog_probability_pct
FROM forecast_view
WHERE date IS NOT NULL AND visibility_midnight < 1000
