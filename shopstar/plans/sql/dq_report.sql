-- The 21 checks with PASS or FAIL.
SELECT check_name, issues, CASE WHEN issues = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM (SELECT * FROM (SELECT 'fact_sales: orphan customer_id' AS check_name, count(*) AS issues FROM fact_sales f
  WHERE NOT EXISTS (SELECT 1 FROM dim_customer k WHERE k.customer_id = f.customer_id)
UNION ALL SELECT 'fact_sales: orphan product_id', count(*) FROM fact_sales f
  WHERE NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.product_id = f.product_id)
UNION ALL SELECT 'fact_sales: orphan date_key', count(*) FROM fact_sales f
  WHERE NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_key = f.date_key)
UNION ALL SELECT 'fact_churn: orphan customer_id', count(*) FROM fact_churn f
  WHERE NOT EXISTS (SELECT 1 FROM dim_customer k WHERE k.customer_id = f.customer_id)
UNION ALL SELECT 'fact_churn: orphan date_key', count(*) FROM fact_churn f
  WHERE f.date_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_key = f.date_key)
UNION ALL SELECT 'fact_ab_test: orphan user_id', count(*) FROM fact_ab_test f
  WHERE NOT EXISTS (SELECT 1 FROM dim_customer k WHERE k.customer_id = f.user_id)
UNION ALL SELECT 'fact_ab_test: orphan experiment_id', count(*) FROM fact_ab_test f
  WHERE f.experiment_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_experiment e WHERE e.experiment_id = f.experiment_id)
) UNION ALL SELECT * FROM (SELECT 'dim_customer: NULL region' AS check_name, count(*) FILTER (WHERE region IS NULL) AS issues FROM dim_customer
UNION ALL SELECT 'dim_customer: NULL income_band', count(*) FILTER (WHERE income_band IS NULL) FROM dim_customer
UNION ALL SELECT 'dim_product: NULL category', count(*) FILTER (WHERE category IS NULL) FROM dim_product
UNION ALL SELECT 'fact_sales: NULL revenue', count(*) FILTER (WHERE revenue IS NULL) FROM fact_sales
UNION ALL SELECT 'fact_sales: NULL quantity', count(*) FILTER (WHERE quantity IS NULL) FROM fact_sales
UNION ALL SELECT 'fact_churn: NULL total_spend', count(*) FILTER (WHERE total_spend IS NULL) FROM fact_churn
UNION ALL SELECT 'fact_ab_test: NULL experiment_id', count(*) FILTER (WHERE experiment_id IS NULL) FROM fact_ab_test
) UNION ALL SELECT * FROM (SELECT 'fact_sales: negative revenue' AS check_name, count(*) FILTER (WHERE revenue < 0) AS issues FROM fact_sales
UNION ALL SELECT 'fact_sales: zero or negative quantity', count(*) FILTER (WHERE quantity <= 0) FROM fact_sales
UNION ALL SELECT 'fact_churn: churn_date set but churn_flag=false', count(*) FILTER (WHERE churn_date IS NOT NULL AND NOT churn_flag) FROM fact_churn
UNION ALL SELECT 'fact_ab_test: invalid group_name value', count(*) FILTER (WHERE group_name NOT IN ('control', 'treatment')) FROM fact_ab_test
UNION ALL SELECT 'dim_customer: invalid income_band', count(*) FILTER (WHERE income_band NOT IN ('Low', 'Medium', 'High', 'Unknown')) FROM dim_customer
) UNION ALL SELECT * FROM (SELECT 'dim_customer: duplicate customer_id' AS check_name,
       (SELECT count(*) FROM (SELECT customer_id FROM dim_customer GROUP BY customer_id HAVING count(*) > 1)) AS issues
UNION ALL SELECT 'dim_product: duplicate product_id',
       (SELECT count(*) FROM (SELECT product_id FROM dim_product GROUP BY product_id HAVING count(*) > 1))
))
