-- needs: customer_versions
-- The staged customers as each daily run of the last year saw them.
SELECT * FROM (
  SELECT DISTINCT ON (run_at, customer_id) *
  FROM generate_series(TIMESTAMP '2024-07-01 06:00:00', TIMESTAMP '2025-07-01 06:00:00',
    INTERVAL 1 DAY) runs(run_at)
  JOIN customer_versions ON ifnull(_loaded_at, '-infinity') <= run_at
  ORDER BY precedence)
WHERE email IS NOT NULL
