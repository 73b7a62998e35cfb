-- Customers, churned customers and churn percentage per customer region.
SELECT k.region, count(*) AS total_customers, count(*) FILTER (WHERE f.churn_flag) AS churned,
       CAST(CAST((2 * count(*) FILTER (WHERE f.churn_flag) * 10000 + count(*)) // (2 * count(*)) AS DECIMAL(20,0))
            * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(10,2)) AS churn_rate_pct
FROM fact_churn f JOIN dim_customer k USING (customer_id)
GROUP BY k.region
