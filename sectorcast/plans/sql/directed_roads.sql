SELECT unnest([from_sect, to_sect]) AS here, unnest([to_sect, from_sect]) AS there, length_m, is_lit
FROM road_links
WHERE from_sect IS NOT NULL AND to_sect IS NOT NULL AND length_m >= 0
