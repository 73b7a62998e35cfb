-- Churn rate and mean orders, spend, satisfaction and engagement per region.
SELECT * FROM (
  SELECT k.region,
         CASE WHEN count(DISTINCT CASE WHEN f.churn_flag THEN f.customer_id END) = 0 THEN NULL
              ELSE count(DISTINCT CASE WHEN f.churn_flag THEN f.customer_id END) / count(DISTINCT f.customer_id) END AS churn_rate,
         avg(f.num_orders) AS avg_orders,
         CAST(sum(f.total_spend) AS DOUBLE) / count(*) AS avg_spend,
         avg(CAST(f.satisfaction_score AS DOUBLE)) AS avg_satisfaction,
         avg(CAST(f.engagement_score AS DOUBLE)) AS avg_engagement
  FROM fact_churn f JOIN dim_customer k USING (customer_id)
  GROUP BY k.region)
WHERE churn_rate IS NOT NULL OR avg_orders IS NOT NULL OR avg_spend IS NOT NULL
   OR avg_satisfaction IS NOT NULL OR avg_engagement IS NOT NULL
