-- Reported spend and orders of each churn-feed customer against its loaded sales.
SELECT c.customer_id, c.total_spend AS reported_spend, c.num_orders AS reported_orders,
       CAST(coalesce(s.revenue, 0) AS DECIMAL(22,2)) AS sales_revenue, coalesce(s.n, 0) AS sales_lines,
       CAST(c.total_spend - coalesce(s.revenue, 0) AS DECIMAL(23,2)) AS spend_gap
FROM fact_churn c
LEFT JOIN (SELECT customer_id, sum(revenue) AS revenue, count(*) AS n FROM fact_sales GROUP BY customer_id) s USING (customer_id)
