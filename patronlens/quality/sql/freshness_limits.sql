SELECT * FROM (VALUES
  ('customers', 25, 49), ('orders', 25, 49), ('order_items', 25, 49), ('transactions', 2, 6),
  ('clickstream', 2, 6), ('campaigns', 25, 49), ('products', 25, 49)
) limits(source, warn_after_hours, error_after_hours)
