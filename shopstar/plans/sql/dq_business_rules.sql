-- Rows breaking five business rules; NULL never breaks one.
SELECT 'fact_sales: negative revenue' AS check_name, count(*) FILTER (WHERE revenue < 0) AS issues FROM fact_sales
UNION ALL SELECT 'fact_sales: zero or negative quantity', count(*) FILTER (WHERE quantity <= 0) FROM fact_sales
UNION ALL SELECT 'fact_churn: churn_date set but churn_flag=false', count(*) FILTER (WHERE churn_date IS NOT NULL AND NOT churn_flag) FROM fact_churn
UNION ALL SELECT 'fact_ab_test: invalid group_name value', count(*) FILTER (WHERE group_name NOT IN ('control', 'treatment')) FROM fact_ab_test
UNION ALL SELECT 'dim_customer: invalid income_band', count(*) FILTER (WHERE income_band NOT IN ('Low', 'Medium', 'High', 'Unknown')) FROM dim_customer
