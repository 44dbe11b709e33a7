-- needs: message_versions
SELECT campaign_response_id, customer_id, campaign_id, campaign_name, campaign_type, sent_at,
  opened_at, clicked_at, converted_at, unsubscribed_at, conversion_amount,
  opened_at IS NOT NULL AS is_opened,
  clicked_at IS NOT NULL AS is_clicked,
  converted_at IS NOT NULL AS is_converted,
  unsubscribed_at IS NOT NULL AS is_unsubscribed,
  date_diff('hour', sent_at, opened_at) AS hours_to_open,
  date_diff('hour', sent_at, clicked_at) AS hours_to_click,
  date_diff('hour', sent_at, converted_at) AS hours_to_convert,
  CASE
    WHEN is_converted THEN 'converted'
    WHEN is_clicked THEN 'clicked'
    WHEN is_opened THEN 'opened'
    WHEN is_unsubscribed THEN 'unsubscribed'
    ELSE 'sent_only'
  END AS engagement_level,
  sent_at::DATE::TIMESTAMP AS sent_date, strftime(sent_at, '%b') AS sent_month,
  strftime(sent_at, '%Y')::INT AS sent_year, _source_file, _loaded_at
FROM (SELECT DISTINCT ON (campaign_response_id) * FROM message_versions ORDER BY precedence)
WHERE customer_id IS NOT NULL AND sent_at IS NOT NULL
