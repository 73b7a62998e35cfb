-- Churn rate per membership status; segments without churn are absent.
SELECT k.membership_status,
       count(DISTINCT CASE WHEN f.churn_flag THEN f.customer_id END) / count(DISTINCT f.customer_id) AS churn_rate
FROM fact_churn f JOIN dim_customer k USING (customer_id)
GROUP BY k.membership_status
HAVING count(DISTINCT CASE WHEN f.churn_flag THEN f.customer_id END) > 0
