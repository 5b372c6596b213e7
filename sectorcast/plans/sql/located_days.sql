-- uses: current_daily
SELECT * FROM current_daily WHERE longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90
