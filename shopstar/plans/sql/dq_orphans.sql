-- Fact rows whose foreign key finds no dimension row.
SELECT 'fact_sales: orphan customer_id' AS check_name, count(*) AS issues FROM fact_sales f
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
