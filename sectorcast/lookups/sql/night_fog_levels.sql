-- uses: current_daily, foggy_nights
SELECT days.pc_sect, validity_date, coalesce(fog.fog_level, 0) AS fog_level
FROM current_daily days
LEFT JOIN foggy_nights fog ON fog.pc_sect = days.pc_sect AND night_date = validity_date
