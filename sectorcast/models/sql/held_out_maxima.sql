-- uses: held_out_forecasts
SELECT * EXCLUDE (fog) FROM held_out_forecasts WHERE early_max IS NOT NULL AND final_max IS NOT NULL
