SELECT strftime(date, '%Y%m%d')::INT AS date_key, date, day(date)::INT AS day,
    NULL::INT AS week_day, month(date)::INT AS month, year(date)::INT AS year,
    quarter(date)::INT AS quarter,
    ['Winter', 'Spring', 'Summer', 'Autumn'][coalesce(month(date) % 12 // 3 + 1, 4)] AS season
FROM (SELECT DISTINCT validity_date AS date FROM forecast_daily)
