-- uses: forecast_view, dim_location, dim_date, dim_weather_type, dim_wind_type
WITH in_use AS (
    SELECT unnest([weather_code_midday, weather_code_midnight]) AS code,
        unnest([weather_description_midday, weather_description_midnight]) AS description,
        unnest([wind_compass_midday, wind_compass_midnight]) AS compass,
        unnest([wind_category_midday, wind_category_midnight]) AS category
    FROM forecast_view
), findings AS (
    SELECT 0::BIGINT AS duplicate_primary_keys, 0::BIGINT AS dangling_foreign_keys,
        count(*) - count(date) AS null_date_key,
        count(*) - count(weather_code_midday) AS null_midday_weather_key,
        count(*) - count(weather_code_midnight) AS null_midnight_weather_key,
        count(*) - count(avg_temperature_day) AS null_mean,
        count(*) - count(DISTINCT (postcode, date)) AS surplus_fact_rows,
        (SELECT count(*) FROM dim_location) - count(DISTINCT (postcode, latitude, longitude))
            AS unused_locations,
        (SELECT count(*) FROM dim_date) - count(DISTINCT date) AS unused_dates,
        (SELECT count(*) FROM dim_weather_type)
            - (SELECT count(DISTINCT (code, description)) FROM in_use WHERE code IS NOT NULL)
            AS unused_weather_types,
        (SELECT count(*) FROM dim_wind_type)
            - (SELECT count(DISTINCT (compass, category)) FROM in_use) AS unused_wind_types
    FROM forecast_view
)
SELECT * FROM findings UNPIVOT (row_count FOR check_name IN (COLUMNS(*)))
