-- Every loaded event row, cleaned. Among the rows of one id, the lowest precedence wins.
SELECT
  lower(trim(COLUMNS(['event_id', 'session_id', 'customer_id', 'anonymous_id', 'event_type',
    'product_id', 'category', 'search_term', 'device_type', 'channel']), ' ')),
  trim(COLUMNS(['page_url', 'referrer']), ' '),
  event_timestamp, ifnull(dwell_time_seconds, 0) AS dwell_time_seconds, _source_file, _loaded_at,
  row_number() OVER (ORDER BY r._loaded_at DESC NULLS FIRST, r.event_id DESC, r.session_id DESC,
    r.customer_id DESC, r.anonymous_id DESC, r.event_timestamp DESC, r.event_type DESC,
    r.page_url DESC, r.product_id DESC, r.category DESC, r.search_term DESC, r.device_type DESC,
    r.channel DESC, r.referrer DESC, r.dwell_time_seconds DESC, r._source_file DESC) AS precedence
FROM raw_clickstream r
WHERE r.event_id IS NOT NULL
