-- Reference derivation of the loaded star from the three raw feeds, as DuckDB SQL.
-- A list of common table expressions (to follow WITH): stg_* typed feeds with rule
-- flags, delivery status, the five dimensions, the three facts and the load log.
-- Rules: too_long, missing, bad_type, out_of_range, bad_value, duplicate_key, no_first_seen.
stg_sales AS (
  SELECT *,
    CASE WHEN regexp_full_match(order_date, '([1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_date AS DATE) END AS p_order_date,
    CASE WHEN regexp_full_match(quantity, '-?[0-9]+') THEN TRY_CAST(quantity AS INTEGER) END AS p_quantity,
    CASE WHEN regexp_full_match(revenue, '-?[0-9]{1,10}(\.[0-9]+)?') THEN TRY_CAST(revenue AS DECIMAL(12,2)) END AS p_revenue,
    CASE WHEN regexp_full_match(cost, '-?[0-9]{1,10}(\.[0-9]+)?') THEN TRY_CAST(cost AS DECIMAL(12,2)) END AS p_cost,
    CASE WHEN regexp_full_match(gross_profit, '-?[0-9]{1,10}(\.[0-9]+)?') THEN TRY_CAST(gross_profit AS DECIMAL(12,2)) END AS p_gross_profit
  FROM sales_raw
),
chk_sales AS (
  SELECT *,
    coalesce(length(order_id) > 20 OR length(customer_id) > 20 OR length(product_id) > 20 OR length(channel) > 50
      OR length(order_date) > 20 OR length(category) > 50 OR length(product_name) > 100 OR length(region) > 50
      OR length(quantity) > 20 OR length(unit_price) > 20 OR length(revenue) > 20 OR length(cost) > 20
      OR length(gross_profit) > 20, false) AS r_too_long,
    (coalesce(customer_id, '') = '' OR coalesce(product_id, '') = '' OR coalesce(order_date, '') = ''
      OR coalesce(category, '') = '' OR coalesce(product_name, '') = '' OR coalesce(region, '') = ''
      OR coalesce(quantity, '') = '' OR coalesce(revenue, '') = '' OR coalesce(gross_profit, '') = '') AS r_missing,
    ((coalesce(order_date, '') <> '' AND p_order_date IS NULL) OR (coalesce(quantity, '') <> '' AND p_quantity IS NULL)
      OR (coalesce(revenue, '') <> '' AND NOT regexp_full_match(revenue, '-?[0-9]{1,10}(\.[0-9]+)?'))
      OR (coalesce(cost, '') <> '' AND NOT regexp_full_match(cost, '-?[0-9]{1,10}(\.[0-9]+)?'))
      OR (coalesce(gross_profit, '') <> '' AND NOT regexp_full_match(gross_profit, '-?[0-9]{1,10}(\.[0-9]+)?'))) AS r_bad_type,
    coalesce(p_order_date < DATE '2020-01-01' OR p_order_date > DATE '2030-12-31', false)
      OR coalesce(p_quantity <= 0, false) OR coalesce(p_revenue < 0, false) AS r_out_of_range,
    false AS r_bad_value, false AS r_duplicate_key, false AS r_no_first_seen
  FROM stg_sales
),
stg_churn AS (
  SELECT *,
    CASE WHEN regexp_full_match(last_order_date, '([1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(last_order_date AS DATE) END AS p_last_order_date,
    CASE WHEN regexp_full_match(churn_date, '([1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(churn_date AS DATE) END AS p_churn_date,
    CASE WHEN regexp_full_match(num_orders, '-?[0-9]+') THEN TRY_CAST(num_orders AS INTEGER) END AS p_num_orders,
    CASE WHEN regexp_full_match(total_spend, '-?[0-9]{1,10}(\.[0-9]+)?') THEN TRY_CAST(total_spend AS DECIMAL(12,2)) END AS p_total_spend,
    CASE WHEN regexp_full_match(engagement_score, '-?[0-9]{1,10}(\.[0-9]+)?') THEN TRY_CAST(engagement_score AS DECIMAL(14,4)) END AS p_engagement_wide,
    CASE WHEN regexp_full_match(engagement_score, '-?[0-9]{1,10}(\.[0-9]+)?') THEN TRY_CAST(engagement_score AS DECIMAL(5,2)) END AS p_engagement_score,
    count(*) OVER (PARTITION BY batch_id, customer_id) AS key_rows
  FROM churn_raw
),
chk_churn AS (
  SELECT c.*,
    coalesce(length(customer_id) > 20 OR length(region) > 50 OR length(income_band) > 20
      OR length(membership_status) > 20 OR length(total_spend) > 20 OR length(num_orders) > 20
      OR length(last_order_date) > 20 OR length(days_since_last_order) > 20 OR length(engagement_score) > 20
      OR length(churn_flag) > 10 OR length(churn_date) > 20, false) AS r_too_long,
    (coalesce(customer_id, '') = '' OR coalesce(region, '') = '' OR coalesce(income_band, '') = ''
      OR coalesce(membership_status, '') = '' OR coalesce(total_spend, '') = '' OR coalesce(num_orders, '') = '') AS r_missing,
    ((coalesce(last_order_date, '') <> '' AND p_last_order_date IS NULL)
      OR (coalesce(churn_date, '') <> '' AND p_churn_date IS NULL)
      OR (coalesce(num_orders, '') <> '' AND p_num_orders IS NULL)
      OR (coalesce(total_spend, '') <> '' AND NOT regexp_full_match(total_spend, '-?[0-9]{1,10}(\.[0-9]+)?'))
      OR (coalesce(engagement_score, '') <> '' AND NOT regexp_full_match(engagement_score, '-?[0-9]{1,10}(\.[0-9]+)?'))) AS r_bad_type,
    coalesce(p_churn_date < DATE '2020-01-01' OR p_churn_date > DATE '2030-12-31', false)
      OR coalesce(p_total_spend < 0, false) OR coalesce(p_engagement_wide >= 1000, false) AS r_out_of_range,
    ((coalesce(income_band, '') <> '' AND income_band NOT IN ('Low', 'Medium', 'High', 'Unknown'))
      OR (coalesce(membership_status, '') <> '' AND membership_status NOT IN ('Standard', 'Premium'))) AS r_bad_value,
    (coalesce(customer_id, '') <> '' AND key_rows > 1) AS r_duplicate_key,
    (coalesce(last_order_date, '') = '' AND NOT EXISTS (
      SELECT 1 FROM sales_raw s WHERE s.batch_id = c.batch_id AND s.customer_id = c.customer_id)) AS r_no_first_seen
  FROM stg_churn c
),
stg_ab AS (
  SELECT *,
    CASE WHEN regexp_full_match(conversion_date, '([1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(conversion_date AS DATE) END AS p_conversion_date,
    CASE WHEN regexp_full_match(revenue, '-?[0-9]{1,10}(\.[0-9]+)?') THEN TRY_CAST(revenue AS DECIMAL(12,2)) END AS p_revenue
  FROM ab_test_raw
),
chk_ab AS (
  SELECT *,
    coalesce(length(user_id) > 20 OR length(experiment_name) > 100 OR length("group") > 20 OR length(converted) > 10
      OR length(conversion_date) > 20 OR length(revenue) > 20 OR length(page_views) > 20
      OR length(time_on_site_secs) > 20, false) AS r_too_long,
    (coalesce(user_id, '') = '' OR coalesce(experiment_name, '') = '' OR coalesce("group", '') = '') AS r_missing,
    ((coalesce(conversion_date, '') <> '' AND p_conversion_date IS NULL)
      OR (coalesce(revenue, '') <> '' AND NOT regexp_full_match(revenue, '-?[0-9]{1,10}(\.[0-9]+)?'))) AS r_bad_type,
    coalesce(p_conversion_date < DATE '2020-01-01' OR p_conversion_date > DATE '2030-12-31', false) AS r_out_of_range,
    coalesce("group" <> '' AND "group" NOT IN ('control', 'treatment'), false) AS r_bad_value,
    false AS r_duplicate_key, false AS r_no_first_seen
  FROM stg_ab
),
feed_rules AS (
  SELECT 'sales' AS feed, batch_id, loaded_at, r_too_long, r_missing, r_bad_type, r_out_of_range, r_bad_value, r_duplicate_key, r_no_first_seen FROM chk_sales
  UNION ALL
  SELECT 'churn', batch_id, loaded_at, r_too_long, r_missing, r_bad_type, r_out_of_range, r_bad_value, r_duplicate_key, r_no_first_seen FROM chk_churn
  UNION ALL
  SELECT 'ab_test', batch_id, loaded_at, r_too_long, r_missing, r_bad_type, r_out_of_range, r_bad_value, r_duplicate_key, r_no_first_seen FROM chk_ab
),
delivery AS (
  SELECT batch_id, min(loaded_at) AS loaded_at,
    count(*) FILTER (WHERE feed = 'sales') AS sales_rows,
    count(*) FILTER (WHERE feed = 'churn') AS churn_rows,
    count(*) FILTER (WHERE feed = 'ab_test') AS ab_rows,
    count(*) FILTER (WHERE r_too_long OR r_missing OR r_bad_type OR r_out_of_range OR r_bad_value
                     OR r_duplicate_key OR r_no_first_seen) AS violating_rows
  FROM feed_rules GROUP BY batch_id
),
accepted AS (
  SELECT batch_id, loaded_at, row_number() OVER (ORDER BY loaded_at, batch_id) AS seq
  FROM delivery WHERE violating_rows = 0
),
acc_sales AS (
  SELECT a.seq, a.loaded_at AS batch_loaded_at, s.* FROM chk_sales s JOIN accepted a USING (batch_id)
),
acc_churn AS (
  SELECT a.seq, a.loaded_at AS batch_loaded_at, c.* FROM chk_churn c JOIN accepted a USING (batch_id)
),
acc_ab AS (
  SELECT a.seq, a.loaded_at AS batch_loaded_at, x.* FROM chk_ab x JOIN accepted a USING (batch_id)
),
new_channels AS (
  SELECT channel AS channel_name, min(seq) AS first_seq FROM acc_sales
  WHERE coalesce(channel, '') <> '' AND channel NOT IN ('online', 'store', 'mobile') GROUP BY channel
),
dim_channel AS (
  SELECT * FROM (VALUES (1, 'online'), (2, 'store'), (3, 'mobile')) AS seeds(channel_id, channel_name)
  UNION ALL
  SELECT CAST(3 + row_number() OVER (ORDER BY first_seq, channel_name) AS INTEGER), channel_name FROM new_channels
),
dim_experiment AS (
  SELECT CAST(row_number() OVER (ORDER BY first_seq, experiment_name) AS INTEGER) AS experiment_id, experiment_name,
         CAST(NULL AS VARCHAR) AS description
  FROM (SELECT experiment_name, min(seq) AS first_seq FROM acc_ab GROUP BY experiment_name)
),
dim_product AS (
  SELECT product_id, category, product_name, batch_loaded_at AS created_at FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY seq, p_order_date, category, product_name) AS rn
    FROM acc_sales) WHERE rn = 1
),
sales_cd AS (
  SELECT seq, batch_loaded_at, customer_id, min(p_order_date) AS min_date, max(p_order_date) AS max_date,
         substr(min(strftime(p_order_date, '%Y-%m-%d') || region), 11) AS first_region
  FROM acc_sales GROUP BY seq, batch_loaded_at, customer_id
),
churn_cd AS (
  SELECT c.*, coalesce(s.min_date, c.p_last_order_date) AS first_seen_cand, s.max_date AS last_purchase
  FROM acc_churn c LEFT JOIN sales_cd s ON s.seq = c.seq AND s.customer_id = c.customer_id
),
first_churn AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY seq) AS rn FROM churn_cd) WHERE rn = 1
),
last_churn AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY seq DESC) AS rn FROM churn_cd) WHERE rn = 1
),
first_sales AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY seq) AS rn FROM sales_cd) WHERE rn = 1
),
customer_keys AS (
  SELECT customer_id FROM first_churn UNION SELECT customer_id FROM first_sales
),
dim_customer AS (
  SELECT k.customer_id, CAST(NULL AS VARCHAR) AS customer_name,
    CASE WHEN lc.customer_id IS NOT NULL THEN lc.region ELSE fs.first_region END AS region,
    CASE WHEN lc.customer_id IS NOT NULL THEN lc.income_band ELSE 'Unknown' END AS income_band,
    CASE WHEN lc.customer_id IS NOT NULL THEN lc.membership_status ELSE 'Standard' END AS membership_status,
    CASE WHEN fc.customer_id IS NOT NULL AND (fs.customer_id IS NULL OR fc.seq <= fs.seq) THEN fc.first_seen_cand
         ELSE fs.min_date END AS first_seen_date,
    CASE WHEN lc.customer_id IS NOT NULL THEN lc.last_purchase ELSE fs.max_date END AS last_purchase_date,
    CASE WHEN lc.customer_id IS NOT NULL THEN coalesce(lc.churn_flag = '1', false) ELSE false END AS is_churned,
    CASE WHEN fc.customer_id IS NOT NULL AND (fs.customer_id IS NULL OR fc.seq <= fs.seq) THEN fc.batch_loaded_at
         ELSE fs.batch_loaded_at END AS created_at,
    CASE WHEN lc.customer_id IS NOT NULL THEN lc.batch_loaded_at ELSE fs.batch_loaded_at END AS updated_at,
    least(fc.seq, fs.seq) AS known_seq
  FROM customer_keys k
  LEFT JOIN first_churn fc USING (customer_id)
  LEFT JOIN last_churn lc USING (customer_id)
  LEFT JOIN first_sales fs USING (customer_id)
),
fact_churn AS (
  SELECT customer_id, coalesce(churn_flag = '1', false) AS churn_flag, p_churn_date AS churn_date,
    CAST(year(p_churn_date) * 10000 + month(p_churn_date) * 100 + day(p_churn_date) AS INTEGER) AS date_key,
    p_total_spend AS total_spend, p_num_orders AS num_orders,
    p_engagement_score AS engagement_score,
    CAST(NULL AS DECIMAL(5,2)) AS satisfaction_score, CAST(NULL AS DECIMAL(12,2)) AS annual_income_usd,
    p_last_order_date AS last_order_date
  FROM last_churn
),
fact_sales AS (
  SELECT CAST(row_number() OVER () AS BIGINT) AS sale_id, s.customer_id, s.product_id,
    CAST(year(p_order_date) * 10000 + month(p_order_date) * 100 + day(p_order_date) AS INTEGER) AS date_key,
    c.channel_id, p_quantity AS quantity, p_revenue AS revenue, p_cost AS cogs, p_gross_profit AS gross_profit,
    s.batch_id
  FROM acc_sales s JOIN dim_channel c ON c.channel_name = s.channel
),
fact_ab_test AS (
  SELECT CAST(row_number() OVER () AS BIGINT) AS ab_test_id, x.user_id, e.experiment_id, x."group" AS group_name,
    coalesce(x.converted = '1', false) AS converted,
    CAST(year(p_conversion_date) * 10000 + month(p_conversion_date) * 100 + day(p_conversion_date) AS INTEGER) AS date_key,
    coalesce(p_revenue, CAST(0 AS DECIMAL(12,2))) AS revenue, x.batch_id
  FROM acc_ab x JOIN dim_customer k ON k.customer_id = x.user_id AND k.known_seq <= x.seq
  LEFT JOIN dim_experiment e ON e.experiment_name = x.experiment_name
),
dim_date AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date,
    CAST(year(d) AS SMALLINT) AS year, CAST(quarter(d) AS SMALLINT) AS quarter, CAST(month(d) AS SMALLINT) AS month,
    rpad(monthname(d), 9, ' ') AS month_name, CAST(weekofyear(d) AS SMALLINT) AS week, CAST(day(d) AS SMALLINT) AS day,
    rpad(dayname(d), 9, ' ') AS day_name, dayofweek(d) IN (0, 6) AS is_weekend
  FROM (SELECT CAST(range AS DATE) AS d FROM range(DATE '2020-01-01', DATE '2031-01-01', INTERVAL 1 DAY))
),
load_log AS (
  SELECT d.batch_id, d.loaded_at, CASE WHEN d.violating_rows = 0 THEN 'loaded' ELSE 'rejected' END AS status,
    d.sales_rows, d.churn_rows, d.ab_rows, d.violating_rows,
    coalesce((SELECT count(*) FROM fact_sales f WHERE f.batch_id = d.batch_id), 0) AS sales_added,
    coalesce((SELECT count(*) FROM fact_ab_test f WHERE f.batch_id = d.batch_id), 0) AS ab_added
  FROM delivery d
)
