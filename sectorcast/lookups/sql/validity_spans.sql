-- uses: current_daily
SELECT pc_sect, issued_at, validity_date::TIMESTAMP AS valid_from,
    (validity_date + 1)::TIMESTAMP AS valid_until
FROM current_daily
