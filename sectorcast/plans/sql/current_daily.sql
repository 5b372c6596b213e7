-- uses: latest_daily
SELECT * FROM latest_daily WHERE pc_sect IS NOT NULL AND validity_date IS NOT NULL
