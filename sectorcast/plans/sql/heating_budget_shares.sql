-- uses: current_daily
SELECT *,
    degree_days / nullif(sum(degree_days) OVER (PARTITION BY valid_month), 0)::DOUBLE
        AS budget_share
FROM (
    SELECT site_id, date_trunc('month', validity_date)::DATE AS valid_month, count(*) AS days,
        sum(greatest(18 - max_temperature_day, 0))::DECIMAL(12, 2) AS degree_days
    FROM company_sites
    JOIN current_daily USING (pc_sect)
    WHERE site_kind IN ('warehouse', 'office')
    GROUP BY ALL
)
