-- uses: ranked_daily, current_daily
-- The early forecasts that the models are tried on, beside their final values.
SELECT pc_sect, validity_date, early.max_temperature_day AS early_max,
    late.max_temperature_day AS final_max, late.visibility_approx_local_midnight < 1000 AS fog
FROM (
    SELECT DISTINCT ON (pc_sect, validity_date) *
    FROM ranked_daily
    WHERE issued_at <= validity_date - INTERVAL 48 HOUR
    ORDER BY standing
) early
JOIN current_daily late USING (pc_sect, validity_date)
WHERE late.issued_at > early.issued_at AND validity_date >= '2024-03-15'
