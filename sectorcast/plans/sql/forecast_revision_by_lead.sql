-- uses: daily_versions, current_daily
SELECT valid_month, lead_days, count(*) AS versions, count(*) FILTER (changed) AS weather_changes,
    count(miss) AS compared, avg(miss) AS bias, avg(abs(miss)) AS mean_abs_error,
    sqrt(avg(pow(miss, 2))) AS rmse
FROM (
    SELECT date_trunc('month', validity_date)::DATE AS valid_month,
        (validity_date - early.issued_at::DATE)::INT AS lead_days,
        early.significant_weather_day IS DISTINCT FROM late.significant_weather_day AS changed,
        early.max_temperature_day - late.max_temperature_day AS miss
    FROM daily_versions early
    JOIN current_daily late USING (pc_sect, validity_date)
    WHERE early.issued_at < late.issued_at
)
GROUP BY ALL
