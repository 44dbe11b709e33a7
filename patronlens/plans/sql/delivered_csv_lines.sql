-- Every record line of the delivered CSV files, with its fields and whether it is good.
-- A layout lists the type of each column of a feed, in order.
WITH layouts(feed, kinds) AS (VALUES
  ('customers', ['text', 'text', 'text', 'text', 'text', 'date', 'text', 'date', 'text', 'text',
    'text', 'text', 'text', 'text', 'text', 'boolean']),
  ('orders', ['text', 'text', 'timestamp', 'text', 'money', 'money', 'money', 'money', 'text',
    'text', 'text', 'text', 'text', 'text']),
  ('order_items', ['text', 'text', 'text', 'integer', 'price', 'price', 'money', 'text']),
  ('transactions', ['text', 'text', 'text', 'timestamp', 'money', 'text', 'text', 'text', 'text',
    'text', 'text', 'text', 'text', 'text', 'text', 'text', 'boolean']),
  ('campaigns', ['text', 'text', 'text', 'text', 'text', 'timestamp', 'timestamp', 'timestamp',
    'timestamp', 'timestamp', 'money']),
  ('products', ['text', 'text', 'text', 'text', 'text', 'price', 'price', 'text', 'boolean',
    'timestamp'])
), lines AS (
  SELECT file_path, feed, arrived_at, kinds,
    unnest(regexp_split_to_array(body, '\r?\n')[2:]) AS line
  FROM landing_files JOIN layouts USING (feed)
), split AS (
  SELECT *, [if(trim(cell, ' ') IN ('NULL', 'null', 'N/A', ''), NULL, trim(cell, ' '))
    FOR cell IN string_split(line, ',')] AS fields
  FROM lines
  WHERE line != ''
)
SELECT file_path, feed, arrived_at, fields,
  len(fields) = length(kinds) AND list_bool_and(list_transform(fields, lambda f, i: f IS NULL OR
    CASE kinds[i]
      WHEN 'text' THEN true
      WHEN 'boolean' THEN lower(f) IN ('true', 'false')
      WHEN 'date' THEN f >= '0001' AND regexp_full_match(f, '\d{4}-\d\d-\d\d')
        AND TRY_CAST(f AS DATE) IS NOT NULL
      WHEN 'timestamp' THEN f >= '0001'
        AND regexp_full_match(f, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        AND TRY_CAST(f AS TIMESTAMP) IS NOT NULL
      WHEN 'integer' THEN regexp_full_match(f, '-?\d+') AND TRY_CAST(f AS INT) IS NOT NULL
      WHEN 'price' THEN regexp_full_match(f, '-?0*\d{1,8}(\.\d\d?)?')
      WHEN 'money' THEN regexp_full_match(f, '-?0*\d{1,10}(\.\d\d?)?')
    END)) AS good
FROM split
