-- Row counts with each table's minimum.
SELECT table_name, row_count, CAST(CASE table_name WHEN 'dw.dim_date' THEN 4018 WHEN 'dw.dim_channel' THEN 3 ELSE 1 END AS BIGINT) AS min_rows,
  CASE WHEN row_count >= CASE table_name WHEN 'dw.dim_date' THEN 4018 WHEN 'dw.dim_channel' THEN 3 ELSE 1 END THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT 'dw.dim_channel' AS table_name, count(*) AS row_count FROM dim_channel
UNION ALL SELECT 'dw.dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'dw.dim_date', count(*) FROM dim_date
UNION ALL SELECT 'dw.dim_experiment', count(*) FROM dim_experiment
UNION ALL SELECT 'dw.dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dw.fact_ab_test', count(*) FROM fact_ab_test
UNION ALL SELECT 'dw.fact_churn', count(*) FROM fact_churn
UNION ALL SELECT 'dw.fact_sales', count(*) FROM fact_sales
)
