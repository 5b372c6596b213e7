-- uses: current_daily
SELECT pc_sect, date_trunc('month', validity_date)::DATE AS valid_month,
    max(nullif(nullif(visibility_approx_local_midday, -1), 999999)) AS best_visibility
FROM current_daily
GROUP BY ALL
