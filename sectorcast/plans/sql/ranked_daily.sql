-- Every daily row with its standing among the rows of its sector and date; 1 is the newest.
SELECT * EXCLUDE (point, delivered_at), point.lon AS longitude, point.lat AS latitude, delivered_at,
    row_number() OVER (PARTITION BY pc_sect, validity_date ORDER BY
        issued_at DESC, max_temperature_day DESC, min_temperature_night DESC,
        max_feels_like_temperature_day DESC, min_feels_like_temperature_night DESC,
        visibility_approx_local_midday DESC, visibility_approx_local_midnight DESC,
        significant_weather_day DESC, significant_weather_type_day DESC,
        significant_weather_night DESC, significant_weather_type_night DESC,
        wind_speed_approx_local_midday DESC, wind_direction_approx_local_midday DESC,
        wind_speed_approx_local_midnight DESC, wind_direction_approx_local_midnight DESC,
        point.lon DESC, point.lat DESC, delivered_at) AS standing
FROM forecast_daily
