-- Customers whose last trace lies before 2025, by its month, with the sales and experiment rows that they leave behind.
SELECT strftime(t.last_trace, '%Y-%m') AS last_trace_month, count(*) AS customers,
       CAST(sum(t.sales) AS BIGINT) AS sales_moved, CAST(sum(t.tests) AS BIGINT) AS ab_moved, CAST(sum(t.revenue) AS DECIMAL(22,2)) AS revenue_moved
FROM (
  SELECT k.customer_id, coalesce(s.n, 0) AS sales, coalesce(a.n, 0) AS tests, coalesce(s.revenue, 0) AS revenue,
         greatest(k.first_seen_date, k.last_purchase_date, c.last_order_date, c.churn_date, s.last, a.last) AS last_trace
  FROM dim_customer k LEFT JOIN fact_churn c USING (customer_id)
  LEFT JOIN (SELECT customer_id, count(*) AS n, sum(revenue) AS revenue, max(full_date) AS last
             FROM fact_sales JOIN dim_date USING (date_key) GROUP BY 1) s USING (customer_id)
  LEFT JOIN (SELECT user_id AS customer_id, count(*) AS n, max(full_date) AS last
             FROM fact_ab_test LEFT JOIN dim_date USING (date_key) GROUP BY 1) a USING (customer_id)
) t
WHERE t.last_trace < DATE '2025-01-01'
GROUP BY 1
