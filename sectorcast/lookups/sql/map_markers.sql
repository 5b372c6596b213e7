-- uses: current_daily, dim_location
SELECT postcode, validity_date, max_temperature_day, place.latitude, place.longitude
FROM current_daily
JOIN dim_location place ON postcode = pc_sect
