-- needs: raw_rows, freshness_limits
SELECT upper(f.source) AS tbl, count(r.source) AS row_count
FROM freshness_limits f LEFT JOIN raw_rows r ON r.source = f.source
GROUP BY f.source
