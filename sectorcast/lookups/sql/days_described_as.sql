-- uses: current_daily
SELECT pc_sect, validity_date, significant_weather_type_day
FROM current_daily
WHERE contains(significant_weather_type_day, 'Clear')
