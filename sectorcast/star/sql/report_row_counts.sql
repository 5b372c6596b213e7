-- uses: forecast_lead_time, outdoor_work_days, regional_volatility, fog_risk
-- uses: temperature_amplitude, visibility_by_region, daily_chill_factor, temperature_shocks
-- uses: day_night_instability, heating_degree_days
SELECT 'forecast_lead_time' AS report, count(*) AS row_count FROM forecast_lead_time
UNION ALL SELECT 'outdoor_work_days', count(*) FROM outdoor_work_days
UNION ALL SELECT 'regional_volatility', count(*) FROM regional_volatility
UNION ALL SELECT 'fog_risk', count(*) FROM fog_risk
UNION ALL SELECT 'temperature_amplitude', count(*) FROM temperature_amplitude
UNION ALL SELECT 'visibility_by_region', count(*) FROM visibility_by_region
UNION ALL SELECT 'daily_chill_factor', count(*) FROM daily_chill_factor
UNION ALL SELECT 'temperature_shocks', count(*) FROM temperature_shocks
UNION ALL SELECT 'day_night_instability', count(*) FROM day_night_instability
UNION ALL SELECT 'heating_degree_days', count(*) FROM heating_degree_days
