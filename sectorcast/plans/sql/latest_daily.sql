-- uses: ranked_daily
SELECT * EXCLUDE (delivered_at, standing) FROM ranked_daily WHERE standing = 1
