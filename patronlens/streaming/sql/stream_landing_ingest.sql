-- needs: delivered_csv_lines
SELECT date_trunc('hour', f.arrived_at) AS arrival_hour, count(DISTINCT file_path) AS files,
  count(*) FILTER (good) AS rows_loaded, count(*) FILTER (NOT good) AS rows_rejected,
  ifnull(sum(if(good, fields[5], NULL)::DECIMAL(12, 2)), 0)::DECIMAL(22, 2) AS amount_loaded
FROM landing_files f LEFT JOIN delivered_csv_lines USING (file_path)
WHERE f.feed = 'transactions'
GROUP BY 1
