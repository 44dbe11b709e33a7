-- needs: delivered_csv_lines
SELECT file_path, f.feed, count(*) FILTER (good) AS rows_loaded,
  count(*) FILTER (NOT good) AS rows_rejected,
  sum(if(good, len(fields) - list_count(fields), 0))::BIGINT AS null_fields
FROM landing_files f LEFT JOIN delivered_csv_lines USING (file_path)
WHERE f.feed IN ('customers', 'orders', 'order_items', 'transactions', 'campaigns', 'products')
GROUP BY file_path, f.feed
