-- uses: current_daily
-- The repeats of a fact share its visibility, so their mean is the forecast's own value.
SELECT validity_date AS date, pc_sect AS postcode,
    visibility_approx_local_midday::DECIMAL(6, 0) AS avg_visibility_meters
FROM current_daily
