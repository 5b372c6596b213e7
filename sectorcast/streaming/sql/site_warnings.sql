-- uses: current_daily
SELECT site_id, validity_date, issued_at,
    (wind_speed_approx_local_midday <= 28 AND wind_speed_approx_local_midnight <= 28) IS NOT TRUE
        AS wind,
    coalesce(visibility_approx_local_midnight < 1000, false) AS fog,
    coalesce(min_temperature_night < 0, false) AS frost
FROM company_sites
JOIN current_daily USING (pc_sect)
WHERE wind OR fog OR frost
