-- uses: current_daily, directed_roads
WITH RECURSIVE days AS MATERIALIZED (
    SELECT pc_sect, validity_date, coalesce(wind_speed_approx_local_midday <= 28, false) AS is_open
    FROM current_daily
), best(pc_sect, validity_date, distance_m) USING KEY (pc_sect, validity_date) AS (
    SELECT pc_sect, validity_date, 0::BIGINT
    FROM days
    WHERE is_open AND pc_sect IN (SELECT pc_sect FROM company_sites WHERE site_kind = 'warehouse')
    UNION ALL
    SELECT there, changed.validity_date, min(changed.distance_m + length_m)
    FROM best changed
    JOIN directed_roads ON here = changed.pc_sect
    JOIN days ON days.pc_sect = there AND days.validity_date = changed.validity_date AND is_open
    LEFT JOIN recurring.best known
        ON known.pc_sect = there AND known.validity_date = changed.validity_date
    WHERE known.distance_m IS NULL OR changed.distance_m + length_m < known.distance_m
    GROUP BY 1, 2
)
SELECT * FROM days LEFT JOIN best USING (pc_sect, validity_date)
