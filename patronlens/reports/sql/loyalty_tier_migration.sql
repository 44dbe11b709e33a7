-- needs: daily_customers
WITH tiers AS (
  SELECT customer_id, run_at::DATE AS month, ifnull(loyalty_tier, 'UNKNOWN') AS tier
  FROM daily_customers
  WHERE day(run_at) = 1
), moves AS (
  SELECT month, ifnull(earlier.tier, 'ABSENT') AS from_tier,
    ifnull(later.tier, 'ABSENT') AS to_tier,
    count(*) AS customers
  FROM (SELECT * REPLACE ((month + INTERVAL 1 MONTH)::DATE AS month) FROM tiers) earlier
  FULL JOIN tiers later USING (customer_id, month)
  WHERE month BETWEEN '2024-08-01' AND '2025-07-01'
  GROUP BY 1, 2, 3
)
SELECT *, customers / sum(customers) OVER (PARTITION BY month, from_tier) AS share FROM moves
