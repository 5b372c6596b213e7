-- uses: latest_hourly
SELECT pc_sect, validity_date_and_time AS valid_at, screen_temperature AS celsius
FROM latest_hourly
WHERE pc_sect IS NOT NULL AND valid_at IS NOT NULL AND celsius IS NOT NULL
