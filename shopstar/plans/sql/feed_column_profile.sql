-- Rows, blanks, distinct non-blank texts and longest value per feed and column.
WITH long AS (
  SELECT 'sales' AS feed, 'order_id' AS column_name, "order_id" AS value FROM sales_raw
  UNION ALL
  SELECT 'sales' AS feed, 'customer_id' AS column_name, "customer_id" AS value FROM sales_raw
  UNION ALL
  SELECT 'sales' AS feed, 'product_id' AS column_name, "product_id" AS value FROM sales_raw
  UNION ALL
  SELECT 'sales' AS feed, 'channel' AS column_name, "channel" AS value FROM sales_raw
  UNION ALL
  SELECT 'sales' AS feed, 'order_date' AS column_name, "order_date" AS value FROM sales_raw
  UNION ALL
  SELECT 'sales' AS feed, 'category' AS column_name, "category" AS value FROM sales_raw
  UNION ALL
  SELECT 'sales' AS feed, 'product_name' AS column_name, "product_name" AS value FROM sales_raw
  UNION ALL
  SELECT 'sales' AS feed, 'region' AS column_name, "region" AS value FROM sales_raw
  UNION ALL
  SELECT 'sales' AS feed, 'quantity' AS column_name, "quantity" AS value FROM sales_raw
  UNION ALL
  SELECT 'sales' AS feed, 'unit_price' AS column_name, "unit_price" AS value FROM sales_raw
  UNION ALL
  SELECT 'sales' AS feed, 'revenue' AS column_name, "revenue" AS value FROM sales_raw
  UNION ALL
  SELECT 'sales' AS feed, 'cost' AS column_name, "cost" AS value FROM sales_raw
  UNION ALL
  SELECT 'sales' AS feed, 'gross_profit' AS column_name, "gross_profit" AS value FROM sales_raw
  UNION ALL
  SELECT 'churn' AS feed, 'customer_id' AS column_name, "customer_id" AS value FROM churn_raw
  UNION ALL
  SELECT 'churn' AS feed, 'region' AS column_name, "region" AS value FROM churn_raw
  UNION ALL
  SELECT 'churn' AS feed, 'income_band' AS column_name, "income_band" AS value FROM churn_raw
  UNION ALL
  SELECT 'churn' AS feed, 'membership_status' AS column_name, "membership_status" AS value FROM churn_raw
  UNION ALL
  SELECT 'churn' AS feed, 'total_spend' AS column_name, "total_spend" AS value FROM churn_raw
  UNION ALL
  SELECT 'churn' AS feed, 'num_orders' AS column_name, "num_orders" AS value FROM churn_raw
  UNION ALL
  SELECT 'churn' AS feed, 'last_order_date' AS column_name, "last_order_date" AS value FROM churn_raw
  UNION ALL
  SELECT 'churn' AS feed, 'days_since_last_order' AS column_name, "days_since_last_order" AS value FROM churn_raw
  UNION ALL
  SELECT 'churn' AS feed, 'engagement_score' AS column_name, "engagement_score" AS value FROM churn_raw
  UNION ALL
  SELECT 'churn' AS feed, 'churn_flag' AS column_name, "churn_flag" AS value FROM churn_raw
  UNION ALL
  SELECT 'churn' AS feed, 'churn_date' AS column_name, "churn_date" AS value FROM churn_raw
  UNION ALL
  SELECT 'ab_test' AS feed, 'user_id' AS column_name, "user_id" AS value FROM ab_test_raw
  UNION ALL
  SELECT 'ab_test' AS feed, 'experiment_name' AS column_name, "experiment_name" AS value FROM ab_test_raw
  UNION ALL
  SELECT 'ab_test' AS feed, 'group' AS column_name, "group" AS value FROM ab_test_raw
  UNION ALL
  SELECT 'ab_test' AS feed, 'converted' AS column_name, "converted" AS value FROM ab_test_raw
  UNION ALL
  SELECT 'ab_test' AS feed, 'conversion_date' AS column_name, "conversion_date" AS value FROM ab_test_raw
  UNION ALL
  SELECT 'ab_test' AS feed, 'revenue' AS column_name, "revenue" AS value FROM ab_test_raw
  UNION ALL
  SELECT 'ab_test' AS feed, 'page_views' AS column_name, "page_views" AS value FROM ab_test_raw
  UNION ALL
  SELECT 'ab_test' AS feed, 'time_on_site_secs' AS column_name, "time_on_site_secs" AS value FROM ab_test_raw
)
SELECT feed, column_name, count(*) AS rows, count(*) FILTER (WHERE coalesce(value, '') = '') AS blanks,
       count(DISTINCT CASE WHEN coalesce(value, '') <> '' THEN value END) AS distinct_values,
       CAST(coalesce(max(CASE WHEN coalesce(value, '') <> '' THEN length(value) END), 0) AS INTEGER) AS max_length
FROM long
GROUP BY feed, column_name
