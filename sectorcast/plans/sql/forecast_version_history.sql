-- uses: daily_versions
SELECT pc_sect, validity_date, issued_at, row_number() OVER by_issue AS version_no,
    lead(issued_at) OVER by_issue AS superseded_at,
    max_temperature_day, min_temperature_night, significant_weather_day,
    (max_temperature_day - lag(max_temperature_day) OVER by_issue)::DECIMAL(7, 2) AS max_change
FROM daily_versions
WINDOW by_issue AS (PARTITION BY pc_sect, validity_date ORDER BY issued_at)
