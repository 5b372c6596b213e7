-- uses: sector_day_builds
SELECT * EXCLUDE (cutoff, min_temperature_night)
FROM sector_day_builds
WHERE cutoff = if(strftime(validity_date, '%Y-%m') = '2024-02', 'infinity', '2024-02-27')::TIMESTAMP
