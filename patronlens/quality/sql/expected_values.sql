SELECT list_name, unnest(string_split(words, ' ')) AS word
FROM (VALUES
  ('tiers', 'bronze silver gold platinum'),
  ('acquisitions', 'organic paid_search referral social email direct'),
  ('order statuses', 'pending confirmed shipped delivered cancelled returned'),
  ('channels', 'web mobile_app in_store'),
  ('payment methods', 'credit_card debit_card paypal wallet bnpl'),
  ('payment statuses', 'authorized failed refunded chargeback pending'),
  ('devices', 'mobile desktop tablet'),
  ('events', 'page_view product_view add_to_cart remove_from_cart checkout_start checkout_complete '
    || 'purchase search login logout'),
  ('messages', 'email push sms display paid_social'),
  ('categories', 'electronics apparel home sports beauty accessories'),
  ('price bands', 'budget mid premium luxury'),
  ('risk tiers', 'HIGH MEDIUM LOW NORMAL')
) lists(list_name, words)
