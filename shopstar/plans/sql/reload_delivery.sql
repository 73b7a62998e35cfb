-- Row counts after applying the most recently landed loaded delivery once more.
WITH d AS (
  SELECT batch_id, sales_added, ab_added FROM load_log WHERE status = 'loaded'
  ORDER BY loaded_at DESC, batch_id DESC LIMIT 1
)
SELECT d.batch_id, 'loaded' AS status,
       (SELECT count(*) FROM fact_sales) + d.sales_added AS sales_rows,
       (SELECT count(*) FROM fact_ab_test) + d.ab_added AS ab_rows,
       (SELECT count(*) FROM fact_churn) AS churn_rows,
       (SELECT count(*) FROM dim_customer) AS customers,
       (SELECT count(*) FROM dim_product) AS products,
       (SELECT count(*) FROM dim_channel) AS channels,
       (SELECT count(*) FROM dim_experiment) AS experiments,
       (SELECT count(*) FROM dim_date) AS dates
FROM d
