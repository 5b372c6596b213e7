-- uses: current_daily
SELECT today.pc_sect, today.validity_date, today.max_temperature_day,
    earlier.max_temperature_day AS previous_maximum
FROM current_daily today
ASOF LEFT JOIN current_daily earlier
    ON earlier.pc_sect = today.pc_sect AND earlier.validity_date < today.validity_date
