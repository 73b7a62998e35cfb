-- Staged rows per feed and delivery.
SELECT 'sales' AS feed, batch_id, count(*) AS staged_rows FROM sales_raw GROUP BY batch_id
UNION ALL SELECT 'churn', batch_id, count(*) FROM churn_raw GROUP BY batch_id
UNION ALL SELECT 'ab_test', batch_id, count(*) FROM ab_test_raw GROUP BY batch_id
