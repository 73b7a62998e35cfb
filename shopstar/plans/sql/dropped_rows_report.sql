-- Rows of loaded deliveries left out of the facts.
SELECT batch_id, 'sales' AS feed, 'blank_channel' AS reason, sales_rows - sales_added AS dropped_rows
FROM load_log WHERE status = 'loaded' AND sales_rows - sales_added > 0
UNION ALL
SELECT batch_id, 'ab_test', 'unknown_user', ab_rows - ab_added FROM load_log WHERE status = 'loaded' AND ab_rows - ab_added > 0
