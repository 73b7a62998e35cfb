-- Churn rate, total customers, churned customers and revenue of churned customers.
SELECT CASE WHEN c.churned = 0 THEN NULL ELSE c.churned / c.total END AS churn_rate,
       c.total AS total_customers, c.churned,
       (SELECT CAST(sum(f.revenue) AS DECIMAL(22,2)) FROM fact_sales f
         WHERE f.customer_id IN (SELECT customer_id FROM fact_churn WHERE churn_flag)) AS churned_revenue
FROM (SELECT count(DISTINCT customer_id) AS total,
             count(DISTINCT CASE WHEN churn_flag THEN customer_id END) AS churned FROM fact_churn) c
