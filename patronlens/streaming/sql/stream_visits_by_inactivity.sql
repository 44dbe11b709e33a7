-- needs: event_versions
WITH paused AS (
  SELECT *, event_timestamp - INTERVAL 30 MINUTE
    > lag(event_timestamp) OVER (PARTITION BY resolved_user_id ORDER BY event_timestamp)
      AS after_pause
  FROM (SELECT *, ifnull(nullif(customer_id, ''), anonymous_id) AS resolved_user_id
    FROM event_versions)
  WHERE resolved_user_id != '' AND event_timestamp IS NOT NULL
)
SELECT resolved_user_id, min(event_timestamp) AS visit_start, max(event_timestamp) AS visit_end,
  count(DISTINCT event_id) AS events,
  count(DISTINCT event_id) FILTER (event_type = 'purchase') AS purchases
FROM (SELECT *, count(*) FILTER (after_pause)
  OVER (PARTITION BY resolved_user_id ORDER BY event_timestamp) AS visit FROM paused)
GROUP BY resolved_user_id, visit
