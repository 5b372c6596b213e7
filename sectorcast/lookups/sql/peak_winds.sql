-- uses: wind_readings
SELECT pc_sect, max(wind_speed) AS peak_wind_speed FROM wind_readings WHERE is_current GROUP BY ALL
