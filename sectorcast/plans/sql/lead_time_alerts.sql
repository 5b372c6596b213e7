-- uses: current_daily
WITH leads AS (
    SELECT pc_sect, validity_date, issued_at,
        24 * (validity_date - issued_at::DATE) - hour(issued_at) AS lead_hours
    FROM current_daily
    WHERE issued_at IS NOT NULL
    QUALIFY validity_date <= (max(issued_at) OVER ())::DATE + 1
)
SELECT *, quantile_disc(lead_hours, 0.5) OVER (PARTITION BY pc_sect) AS usual_lead_hours
FROM leads
QUALIFY lead_hours >= usual_lead_hours + 24
