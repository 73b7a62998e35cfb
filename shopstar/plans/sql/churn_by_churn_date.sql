-- Churn counts per calendar day through churn_date = full_date.
SELECT d.full_date, count(DISTINCT f.customer_id) AS customers,
       count(DISTINCT CASE WHEN f.churn_flag THEN f.customer_id END) AS churned,
       CASE WHEN count(DISTINCT CASE WHEN f.churn_flag THEN f.customer_id END) = 0 THEN NULL
            ELSE count(DISTINCT CASE WHEN f.churn_flag THEN f.customer_id END) / count(DISTINCT f.customer_id) END AS churn_rate
FROM fact_churn f JOIN dim_date d ON d.full_date = f.churn_date
GROUP BY d.full_date
