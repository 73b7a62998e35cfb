-- Churn rate at each level of region, membership and income band.
SELECT CAST(3 - (grouping(k.region) + grouping(k.membership_status) + grouping(k.income_band)) AS INTEGER) AS level,
       k.region, k.membership_status, k.income_band, count(DISTINCT f.customer_id) AS customers,
       count(DISTINCT CASE WHEN f.churn_flag THEN f.customer_id END) AS churned,
       CASE WHEN count(DISTINCT CASE WHEN f.churn_flag THEN f.customer_id END) = 0 THEN NULL
            ELSE count(DISTINCT CASE WHEN f.churn_flag THEN f.customer_id END) / count(DISTINCT f.customer_id) END AS churn_rate
FROM fact_churn f JOIN dim_customer k USING (customer_id)
GROUP BY ROLLUP (k.region, k.membership_status, k.income_band)
HAVING count(DISTINCT f.customer_id) > 0
