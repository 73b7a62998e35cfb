-- Positive revenue, both A/B groups, both churn outcomes.
SELECT 'total revenue positive' AS check_name,
       CASE WHEN coalesce((SELECT sum(revenue) FROM fact_sales) > 0, false) THEN 'PASS' ELSE 'FAIL' END AS status
UNION ALL SELECT 'ab groups present',
       CASE WHEN EXISTS (SELECT 1 FROM fact_ab_test WHERE group_name = 'control')
             AND EXISTS (SELECT 1 FROM fact_ab_test WHERE group_name = 'treatment') THEN 'PASS' ELSE 'FAIL' END
UNION ALL SELECT 'churn flags mixed',
       CASE WHEN EXISTS (SELECT 1 FROM fact_churn WHERE churn_flag)
             AND EXISTS (SELECT 1 FROM fact_churn WHERE NOT churn_flag) THEN 'PASS' ELSE 'FAIL' END
