-- needs: stg_customers, stg_events
WITH RECURSIVE sightings AS (
  SELECT 'customer:' || nullif(customer_id, '') AS a, 'browser:' || nullif(anonymous_id, '') AS b
  FROM stg_events
), links AS (
  SELECT a, b FROM sightings UNION SELECT b, a FROM sightings
  UNION SELECT 'customer:' || nullif(x.customer_id, ''), 'customer:' || nullif(y.customer_id, '')
    FROM stg_customers x LEFT JOIN stg_customers y ON x.email = y.email AND contains(y.email, '@')
), reached(node, origin) USING KEY (node) AS (
  SELECT DISTINCT a, a FROM links WHERE a IS NOT NULL
  UNION ALL
  SELECT b, min(here.origin)
  FROM reached here JOIN links ON a = here.node JOIN recurring.reached there ON b = there.node
  WHERE here.origin < there.origin
  GROUP BY b
), members AS (
  SELECT origin, split_part(node, ':', 1) AS node_type, node[strpos(node, ':') + 1:] AS node_id,
    (SELECT count(*) FROM sightings WHERE ifnull(b, a) = node) AS events
  FROM reached
)
SELECT node_type, node_id,
  min(node_id) FILTER (node_type = 'customer') OVER same AS resolved_customer_id,
  count(*) FILTER (node_type = 'customer') OVER same AS identity_customers,
  count(*) FILTER (node_type = 'browser') OVER same AS identity_browsers,
  (sum(events) OVER same)::BIGINT AS identity_events
FROM members
WINDOW same AS (PARTITION BY origin)
