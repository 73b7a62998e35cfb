-- Exact repeated rows within each delivery of each feed.
WITH counted AS (
  SELECT 'sales' AS feed, batch_id, count(*) AS n FROM sales_raw
  GROUP BY batch_id, order_id, customer_id, product_id, channel, order_date, category, product_name, region, quantity,
           unit_price, revenue, cost, gross_profit
  UNION ALL
  SELECT 'churn', batch_id, count(*) FROM churn_raw
  GROUP BY batch_id, customer_id, region, income_band, membership_status, total_spend, num_orders, last_order_date,
           days_since_last_order, engagement_score, churn_flag, churn_date
  UNION ALL
  SELECT 'ab_test', batch_id, count(*) FROM ab_test_raw
  GROUP BY batch_id, user_id, experiment_name, "group", converted, conversion_date, revenue, page_views, time_on_site_secs
)
SELECT feed, batch_id, count(*) FILTER (WHERE n > 1) AS repeated_values, CAST(sum(n) - count(*) AS BIGINT) AS surplus_rows
FROM counted
GROUP BY feed, batch_id HAVING count(*) FILTER (WHERE n > 1) > 0
