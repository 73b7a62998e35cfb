-- Every violating feed row once per broken rule, with the row as its CSV line.
WITH lines AS (
  SELECT 'sales' AS feed, batch_id, concat_ws(',', coalesce(order_id, ''), coalesce(customer_id, ''), coalesce(product_id, ''),
           coalesce(channel, ''), coalesce(order_date, ''), coalesce(category, ''), coalesce(product_name, ''),
           coalesce(region, ''), coalesce(quantity, ''), coalesce(unit_price, ''), coalesce(revenue, ''),
           coalesce(cost, ''), coalesce(gross_profit, '')) AS raw_line,
         r_too_long, r_missing, r_bad_type, r_out_of_range, r_bad_value, r_duplicate_key, r_no_first_seen
  FROM chk_sales
  UNION ALL
  SELECT 'churn', batch_id, concat_ws(',', coalesce(customer_id, ''), coalesce(region, ''), coalesce(income_band, ''),
           coalesce(membership_status, ''), coalesce(total_spend, ''), coalesce(num_orders, ''),
           coalesce(last_order_date, ''), coalesce(days_since_last_order, ''), coalesce(engagement_score, ''),
           coalesce(churn_flag, ''), coalesce(churn_date, '')),
         r_too_long, r_missing, r_bad_type, r_out_of_range, r_bad_value, r_duplicate_key, r_no_first_seen
  FROM chk_churn
  UNION ALL
  SELECT 'ab_test', batch_id, concat_ws(',', coalesce(user_id, ''), coalesce(experiment_name, ''), coalesce("group", ''),
           coalesce(converted, ''), coalesce(conversion_date, ''), coalesce(revenue, ''), coalesce(page_views, ''),
           coalesce(time_on_site_secs, '')),
         r_too_long, r_missing, r_bad_type, r_out_of_range, r_bad_value, r_duplicate_key, r_no_first_seen
  FROM chk_ab
)
SELECT feed, batch_id, rule, raw_line FROM (
  UNPIVOT lines ON r_too_long AS too_long, r_missing AS missing, r_bad_type AS bad_type, r_out_of_range AS out_of_range,
                  r_bad_value AS bad_value, r_duplicate_key AS duplicate_key, r_no_first_seen AS no_first_seen
  INTO NAME rule VALUE broken)
WHERE broken
