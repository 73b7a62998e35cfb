-- NULL counts in seven columns.
SELECT 'dim_customer: NULL region' AS check_name, count(*) FILTER (WHERE region IS NULL) AS issues FROM dim_customer
UNION ALL SELECT 'dim_customer: NULL income_band', count(*) FILTER (WHERE income_band IS NULL) FROM dim_customer
UNION ALL SELECT 'dim_product: NULL category', count(*) FILTER (WHERE category IS NULL) FROM dim_product
UNION ALL SELECT 'fact_sales: NULL revenue', count(*) FILTER (WHERE revenue IS NULL) FROM fact_sales
UNION ALL SELECT 'fact_sales: NULL quantity', count(*) FILTER (WHERE quantity IS NULL) FROM fact_sales
UNION ALL SELECT 'fact_churn: NULL total_spend', count(*) FILTER (WHERE total_spend IS NULL) FROM fact_churn
UNION ALL SELECT 'fact_ab_test: NULL experiment_id', count(*) FILTER (WHERE experiment_id IS NULL) FROM fact_ab_test
