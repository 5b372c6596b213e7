WITH sectors AS (
    SELECT pc_sect, translate(split_part(pc_sect, '(', 1),
        'abcdefghijklmnopqrstuvwxyz ' || chr(160), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS sector
    FROM (SELECT pc_sect FROM forecast_daily UNION SELECT pc_sect FROM forecast_hourly)
), days AS (
    FROM forecast_daily JOIN sectors USING (pc_sect)
), spellings AS (
    SELECT DISTINCT ON (sector) sector, pc_sect AS postcode
    FROM (SELECT sector, pc_sect, count(*) AS uses FROM days GROUP BY ALL)
    ORDER BY uses DESC, pc_sect
), points AS (
    SELECT DISTINCT ON (sector) sector, point.lat AS latitude, point.lon AS longitude
    FROM days
    WHERE abs(point.lon) <= 180 AND abs(point.lat) <= 90
    ORDER BY issued_at DESC, longitude DESC, latitude DESC
), descriptions AS (
    SELECT DISTINCT ON (code) code, description
    FROM (
        SELECT code, description, count(*) AS uses
        FROM (
            SELECT significant_weather_day, significant_weather_type_day FROM forecast_daily
            UNION ALL
            SELECT significant_weather_night, significant_weather_type_night FROM forecast_daily
        ) pairs(code, description)
        WHERE description IS NOT NULL
        GROUP BY ALL
    )
    ORDER BY uses DESC, description
), means AS (
    SELECT sector, validity_date_and_time::DATE AS validity_date,
        (round(sum(celsius * 100) / count(celsius)) / 100)::DECIMAL(6, 2) AS mean
    FROM (
        SELECT DISTINCT ON (sector, validity_date_and_time) *, screen_temperature AS celsius
        FROM forecast_hourly JOIN sectors USING (pc_sect)
        ORDER BY issued_at DESC, celsius DESC
    )
    GROUP BY ALL
), newest AS (
    SELECT DISTINCT ON (sector, validity_date) *
    FROM days
    ORDER BY issued_at DESC, max_temperature_day DESC, min_temperature_night DESC,
        max_feels_like_temperature_day DESC, min_feels_like_temperature_night DESC,
        visibility_approx_local_midday DESC, visibility_approx_local_midnight DESC,
        significant_weather_day DESC, significant_weather_night DESC
)
SELECT postcode, validity_date AS date, latitude, longitude,
    by_day.description AS weather_description_midday,
    by_night.description AS weather_description_midnight,
    max_temperature_day, mean AS avg_temperature_day,
    abs(mean - coalesce(lag(mean) OVER (PARTITION BY sector ORDER BY validity_date), mean))
        ::DECIMAL(6, 2) AS past_day_temperature_delta,
    issued_at AS forecast_issued_at
FROM newest
JOIN spellings USING (sector)
LEFT JOIN points USING (sector)
LEFT JOIN means USING (sector, validity_date)
LEFT JOIN descriptions by_day ON by_day.code = significant_weather_day
LEFT JOIN descriptions by_night ON by_night.code = significant_weather_night
