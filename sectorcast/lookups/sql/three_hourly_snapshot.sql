-- uses: current_three_hourly
SELECT * RENAME (celsius AS screen_temperature) FROM current_three_hourly
