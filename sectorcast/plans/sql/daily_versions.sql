-- uses: ranked_daily
SELECT DISTINCT ON (pc_sect, validity_date, issued_at) *
FROM ranked_daily
WHERE pc_sect IS NOT NULL AND validity_date IS NOT NULL AND issued_at IS NOT NULL
ORDER BY standing
