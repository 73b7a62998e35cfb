-- The per-delivery load log.
SELECT batch_id, loaded_at, status, sales_rows, churn_rows, ab_rows, violating_rows, sales_added, ab_added FROM load_log
