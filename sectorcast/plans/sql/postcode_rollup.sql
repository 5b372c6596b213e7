-- uses: current_daily
WITH coded AS (
    SELECT *, max_temperature_day AS high, replace(replace(pc_sect, ' ', ''), chr(160), '') AS bare,
        if(regexp_full_match(bare, '[A-Za-z]+[0-9][0-9]+'), upper(bare), NULL) AS code
    FROM current_daily
), levels AS (
    SELECT *, unnest(['district', 'area', 'all']) AS level,
        unnest([left(code, -1), rtrim(code, '0123456789'), 'ALL']) AS part
    FROM coded
)
SELECT level, coalesce(part, 'OTHER') AS region,
    date_trunc('month', validity_date)::DATE AS valid_month, count(*) AS sector_days,
    (round(sum(high * 100) / count(high)) / 100)::DECIMAL(6, 2) AS mean_max,
    sum(greatest(18 - high, 0))::DECIMAL(18, 2) AS degree_days,
    count(*) FILTER (visibility_approx_local_midnight < 1000) AS fog_nights
FROM levels
GROUP BY ALL
