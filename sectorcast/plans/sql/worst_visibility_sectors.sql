-- uses: current_daily
SELECT validity_date, (row_number() OVER worst_first)::INT AS place, pc_sect,
    visibility_approx_local_midday AS visibility_midday,
    significant_weather_type_day AS weather_description
FROM current_daily
WHERE visibility_approx_local_midday >= 0
WINDOW worst_first AS (PARTITION BY validity_date ORDER BY visibility_approx_local_midday, pc_sect)
QUALIFY place <= 10
