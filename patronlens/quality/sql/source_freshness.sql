-- needs: raw_rows, freshness_limits
SELECT source, max(_loaded_at) AS max_loaded_at,
  (epoch_us(TIMESTAMP '2025-07-01 06:00:00') - epoch_us(max_loaded_at)) / 3600e6 AS age_hours,
  warn_after_hours, error_after_hours,
  CASE WHEN age_hours IS NULL OR age_hours > error_after_hours THEN 'error'
    WHEN age_hours > warn_after_hours THEN 'warn' ELSE 'pass' END AS status
FROM freshness_limits LEFT JOIN raw_rows USING (source)
GROUP BY source, warn_after_hours, error_after_hours
