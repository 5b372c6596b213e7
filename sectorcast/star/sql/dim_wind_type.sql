-- uses: wind_readings
-- The members of the dimension; their keys are generated.
SELECT DISTINCT wind_direction, wind_speed_category FROM wind_readings
