WITH checked AS (
    SELECT delivered_at::DATE AS delivery_date,
        [wind_direction_approx_local_midday, wind_direction_approx_local_midnight] AS bearings,
        [wind_speed_approx_local_midday, wind_speed_approx_local_midnight] AS speeds,
        [visibility_approx_local_midday, visibility_approx_local_midnight] AS ranges,
        MAP {
            'missing_key': pc_sect IS NULL OR validity_date IS NULL OR issued_at IS NULL,
            'missing_point': point.lon + point.lat IS NULL,
            'long_postcode': length(pc_sect) > 20,
            'long_description': greatest(
                length(significant_weather_type_day), length(significant_weather_type_night)) > 50,
            'bad_direction': len([x FOR x IN bearings IF x BETWEEN 0 AND 360]) < 2,
            'bad_speed': len([x FOR x IN speeds IF x BETWEEN 0 AND 28 OR x >= 29]) < 2,
            'bad_visibility': list_min(ranges) < 0 OR list_max(ranges) > 999999,
            'min_above_max': min_temperature_night > max_temperature_day
        } AS failures
    FROM forecast_daily
)
SELECT delivery_date, failure.key AS rule, count(*) AS rows_checked,
    count(*) FILTER (failure.value) AS rows_failed
FROM (SELECT delivery_date, unnest(map_entries(failures)) AS failure FROM checked)
GROUP BY ALL
