-- Distinct buying customers, sales and newly seen buyers per month.
WITH s AS (
  SELECT f.customer_id, strftime(d.full_date, '%Y-%m') AS year_month FROM fact_sales f JOIN dim_date d USING (date_key)
)
SELECT s.year_month, count(DISTINCT s.customer_id) AS active_customers, count(*) AS sales_count,
       count(DISTINCT CASE WHEN strftime(k.first_seen_date, '%Y-%m') = s.year_month THEN s.customer_id END) AS new_customers
FROM s LEFT JOIN dim_customer k USING (customer_id)
GROUP BY s.year_month
