-- uses: current_daily
SELECT validity_date, count(*) FILTER (min_temperature_night < 0) / count(*) AS frost_share
FROM current_daily
GROUP BY ALL
