-- The members of the dimension; their keys are generated.
SELECT DISTINCT unnest([significant_weather_day, significant_weather_night]) AS weather_type_code,
    unnest([significant_weather_type_day, significant_weather_type_night]) AS weather_description
FROM forecast_daily
