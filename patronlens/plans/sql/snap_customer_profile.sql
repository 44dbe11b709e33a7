-- needs: daily_customers
WITH seen AS (
  SELECT *, month(run_at) - row_number() OVER (PARTITION BY customer_id, loyalty_tier, is_active,
    acquisition_channel, region, city, state ORDER BY run_at) AS stretch
  FROM daily_customers
  WHERE day(run_at) = 1 AND run_at >= '2025-05-01'
)
SELECT customer_id, run_at AS valid_from,
  nullif(max(run_at) OVER same, '2025-07-01 06:00:00') + INTERVAL 1 MONTH AS valid_to,
  run_at AS updated_at, md5(customer_id || strftime(run_at, '|%Y-%m-%dT%H:%M:%S')) AS scd_id,
  email, first_name, last_name, loyalty_tier,
  CASE loyalty_tier WHEN 'platinum' THEN 4 WHEN 'gold' THEN 3 WHEN 'silver' THEN 2 ELSE 1 END
    AS loyalty_tier_rank,
  is_active, acquisition_channel, region, city, state, country,
  CASE
    WHEN run_at::DATE - signup_date <= 30 THEN 'new'
    WHEN run_at::DATE - signup_date <= 180 THEN 'developing'
    WHEN run_at::DATE - signup_date <= 365 THEN 'established'
    ELSE 'loyal'
  END AS tenure_band,
  signup_date, _loaded_at
FROM seen
WINDOW same AS (PARTITION BY customer_id, loyalty_tier, is_active, acquisition_channel, region,
  city, state, stretch)
QUALIFY run_at = min(run_at) OVER same
