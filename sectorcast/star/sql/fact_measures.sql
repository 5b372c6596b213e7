-- uses: forecast_view
-- The fact rows without their generated keys.
SELECT COLUMNS('temperature|^visibility|^wind_direction|^wind_speed'),
    strftime(date, '%Y%m%d')::INT AS dim_date_key, forecast_issued_at, postcode
FROM forecast_view
