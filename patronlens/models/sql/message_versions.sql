-- Every loaded campaign row, cleaned. Among the rows of one id, the lowest precedence wins.
SELECT
  lower(trim(COLUMNS(['campaign_response_id', 'customer_id', 'campaign_id', 'campaign_type']),
    ' ')),
  trim(campaign_name, ' ') AS campaign_name,
  sent_at, opened_at, clicked_at, converted_at, unsubscribed_at, _loaded_at,
  ifnull(conversion_amount, 0)::DECIMAL(12, 2) AS conversion_amount, _source_file,
  row_number() OVER (ORDER BY r._loaded_at DESC NULLS FIRST, r.campaign_response_id DESC,
    r.customer_id DESC, r.campaign_id DESC, r.campaign_name DESC, r.campaign_type DESC,
    r.sent_at DESC, r.opened_at DESC, r.clicked_at DESC, r.converted_at DESC,
    r.unsubscribed_at DESC, r.conversion_amount DESC, r._source_file DESC) AS precedence
FROM raw_campaigns r
WHERE r.campaign_response_id IS NOT NULL
