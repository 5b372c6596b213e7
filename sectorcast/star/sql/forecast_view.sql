-- uses: latest_daily, temperature_delta, wind_readings, dim_location, dim_date, dim_weather_type
WITH winds AS (
    SELECT pc_sect, validity_date, list(wind_direction ORDER BY time_of_day) AS compass,
        list(wind_speed_category ORDER BY time_of_day) AS category
    FROM wind_readings
    WHERE standing = 1
    GROUP BY ALL
)
SELECT place.*, newest.validity_date AS date, season,
    significant_weather_day AS weather_code_midday,
    by_day.weather_description AS weather_description_midday,
    significant_weather_night AS weather_code_midnight,
    by_night.weather_description AS weather_description_midnight,
    compass[1] AS wind_compass_midday, category[1] AS wind_category_midday,
    compass[2] AS wind_compass_midnight, category[2] AS wind_category_midnight,
    max_temperature_day, min_temperature_night, daily_avg AS avg_temperature_day,
    past_day_temperature_delta, max_feels_like_temperature_day, min_feels_like_temperature_night,
    visibility_approx_local_midday::DECIMAL(6, 0) AS visibility_midday,
    visibility_approx_local_midnight::DECIMAL(6, 0) AS visibility_midnight,
    wind_direction_approx_local_midday::DECIMAL(3, 0) AS wind_direction_midday,
    wind_direction_approx_local_midnight::DECIMAL(3, 0) AS wind_direction_midnight,
    wind_speed_approx_local_midday AS wind_speed_midday,
    wind_speed_approx_local_midnight AS wind_speed_midnight,
    issued_at AS forecast_issued_at
FROM latest_daily newest
JOIN temperature_delta change ON change.pc_sect = newest.pc_sect
    AND change.validity_date IS NOT DISTINCT FROM newest.validity_date
JOIN winds ON winds.pc_sect = newest.pc_sect
    AND winds.validity_date IS NOT DISTINCT FROM newest.validity_date
JOIN dim_location place ON postcode = newest.pc_sect
LEFT JOIN dim_date ON dim_date.date = newest.validity_date
LEFT JOIN dim_weather_type by_day ON by_day.weather_type_code = significant_weather_day
LEFT JOIN dim_weather_type by_night ON by_night.weather_type_code = significant_weather_night
