-- needs: raw_rows
SELECT 'raw_' || source AS relation, record_id, count(*) AS row_count,
  count(DISTINCT spelling) AS spellings, count(DISTINCT content) AS contents,
  min(_loaded_at) AS first_loaded_at, max(_loaded_at) AS last_loaded_at
FROM raw_rows
WHERE record_id IS NOT NULL
GROUP BY source, record_id
HAVING count(*) > 1
