-- needs: order_versions
SELECT order_id, customer_id, order_date, order_date::DATE::TIMESTAMP AS order_date_day,
  strftime(order_date, '%w')::INT AS order_day_of_week,
  strftime(order_date, '%H')::INT AS order_hour,
  strftime(order_date, '%b') AS order_month, strftime(order_date, '%Y')::INT AS order_year,
  order_status, total_amount, discount_amount, tax_amount, shipping_amount,
  total_amount - discount_amount AS net_revenue, discount_amount > 0 AS is_discounted,
  promo_code IS NOT NULL AS has_promo,
  (order_status IN ('cancelled', 'returned')) IS TRUE AS is_cancelled_or_returned,
  (order_status = 'returned') IS TRUE AS is_returned,
  payment_method, channel, promo_code, shipping_city, shipping_state, shipping_country,
  _source_file, _loaded_at
FROM (SELECT DISTINCT ON (order_id) * FROM order_versions ORDER BY precedence)
WHERE customer_id IS NOT NULL
