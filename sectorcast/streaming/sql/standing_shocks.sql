-- uses: temperature_delta
SELECT * FROM temperature_delta WHERE past_day_temperature_delta > 3.5
