-- uses: current_daily
SELECT pc_sect, first(description ORDER BY nights DESC, description) AS usual_night_weather
FROM (
    SELECT pc_sect, significant_weather_type_night AS description,
        count(significant_weather_type_night) AS nights
    FROM current_daily
    GROUP BY ALL
)
GROUP BY ALL
