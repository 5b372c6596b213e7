-- uses: known_temperatures
SELECT pc_sect, covered + INTERVAL 1 HOUR AS gap_start,
    lead(covered) OVER (PARTITION BY pc_sect ORDER BY covered) - INTERVAL 1 HOUR AS gap_end,
    date_diff('hour', gap_start, gap_end) + 1 AS missing_hours
FROM (SELECT DISTINCT pc_sect, date_trunc('hour', valid_at) AS covered FROM known_temperatures)
QUALIFY missing_hours > 0
