WITH elements AS (
  SELECT file_path, arrived_at,
    unnest(json_extract(if(json_valid(body), body, '[]'), '$[*]')) AS item
  FROM landing_files
  WHERE feed = 'clickstream'
), texts AS (
  SELECT file_path, arrived_at, [if(v IN ('null', ''), NULL, v) FOR v IN json_extract_string(item, [
    'event_id', 'session_id', 'customer_id', 'anonymous_id', 'event_timestamp', 'event_type',
    'page_url', 'product_id', 'category', 'search_term', 'device_type', 'channel', 'referrer',
    'dwell_time_seconds'])] AS f
  FROM elements
  WHERE json_type(item) = 'OBJECT'
)
SELECT f[1] AS event_id, f[2] AS session_id, f[3] AS customer_id, f[4] AS anonymous_id,
  TRY_CAST(f[5] AS TIMESTAMP) AS event_timestamp, f[6] AS event_type, f[7] AS page_url,
  f[8] AS product_id, f[9] AS category, f[10] AS search_term, f[11] AS device_type,
  f[12] AS channel,
  f[13] AS referrer, TRY_CAST(f[14] AS INT) AS dwell_time_seconds, file_path AS _source_file,
  arrived_at AS _loaded_at
FROM texts
WHERE (f[5] IS NULL OR f[5] >= '0001' AND f[5] = strftime(event_timestamp, '%Y-%m-%d %H:%M:%S'))
  AND (f[14] IS NULL OR regexp_full_match(f[14], '-?\d{1,8}'))
