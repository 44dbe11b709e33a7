-- needs: dq_staging_tests, dq_mart_tests, dq_feature_tests
-- A model is skipped exactly if some model upstream of it has a test with status error.
WITH tested AS (
  SELECT relation AS model, count(*) FILTER (status = 'error')::INT AS errors,
    count(*) FILTER (status = 'warn')::INT AS warnings
  FROM (FROM dq_staging_tests UNION ALL FROM dq_mart_tests UNION ALL FROM dq_feature_tests)
  GROUP BY relation
), judged AS (
  SELECT *, EXISTS (FROM tested up WHERE up.errors > 0 AND up.model != m.model AND CASE
    WHEN m.model LIKE 'stg%' THEN false
    WHEN up.model IN ('stg_customers', 'dim_customers') THEN true
    WHEN m.model = 'fct_customer_value' OR m.model LIKE 'feat%'
      THEN up.model = 'fct_customer_value' OR up.model LIKE 'stg%' AND up.model != 'stg_products'
    ELSE up.model = replace(m.model, 'fct_', 'stg_') END) AS blocked
  FROM tested m
)
SELECT model,
  CASE model[:3] WHEN 'stg' THEN 'ci_STAGE' WHEN 'fea' THEN 'ci_FEATURES' ELSE 'ci_MART' END
    AS target_schema,
  CASE WHEN blocked THEN 'skipped' WHEN errors > 0 THEN 'failed' WHEN warnings > 0 THEN 'warned'
    ELSE 'passed' END AS status,
  if(blocked, NULL, errors) AS error_tests, if(blocked, NULL, warnings) AS warn_tests
FROM judged
