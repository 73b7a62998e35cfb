-- Churn rate per six-month band of tenure to 2026-01-01.
SELECT CAST(floor((12 * (2026 - year(k.first_seen_date)) + (1 - month(k.first_seen_date))) / 6) * 6 AS INTEGER) AS tenure_band,
       count(DISTINCT f.customer_id) AS customers, count(DISTINCT CASE WHEN f.churn_flag THEN f.customer_id END) AS churned,
       CASE WHEN count(DISTINCT CASE WHEN f.churn_flag THEN f.customer_id END) = 0 THEN NULL
            ELSE count(DISTINCT CASE WHEN f.churn_flag THEN f.customer_id END) / count(DISTINCT f.customer_id) END AS churn_rate
FROM fact_churn f JOIN dim_customer k USING (customer_id)
WHERE k.first_seen_date IS NOT NULL
GROUP BY 1
