-- Spend, satisfaction, customers and churn rate per region, membership and income band.
SELECT k.region, k.membership_status, k.income_band, CAST(sum(f.total_spend) AS DECIMAL(22,2)) AS total_spend,
       avg(CAST(f.satisfaction_score AS DOUBLE)) AS avg_satisfaction, count(DISTINCT f.customer_id) AS customers,
       CASE WHEN count(DISTINCT CASE WHEN f.churn_flag THEN f.customer_id END) = 0 THEN NULL
            ELSE count(DISTINCT CASE WHEN f.churn_flag THEN f.customer_id END) / count(DISTINCT f.customer_id) END AS churn_rate
FROM fact_churn f JOIN dim_customer k USING (customer_id)
GROUP BY k.region, k.membership_status, k.income_band
