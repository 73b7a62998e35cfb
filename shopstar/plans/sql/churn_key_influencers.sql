-- Attribute values and value bins ranked by churn rate inside the value over the rate outside it.
WITH c AS (
  SELECT f.customer_id, f.churn_flag, k.membership_status, k.region, k.income_band,
         CAST(CAST(floor(f.total_spend / 100) * 100 AS BIGINT) AS VARCHAR) AS spend_bin,
         coalesce(CAST(CAST(floor(f.engagement_score / 10) * 10 AS BIGINT) AS VARCHAR), 'missing') AS engagement_bin
  FROM fact_churn f JOIN dim_customer k USING (customer_id)
), long AS (
  SELECT churn_flag, 'membership_status' AS factor, membership_status AS value FROM c
  UNION ALL SELECT churn_flag, 'region', region FROM c
  UNION ALL SELECT churn_flag, 'income_band', income_band FROM c
  UNION ALL SELECT churn_flag, 'spend_bin', spend_bin FROM c
  UNION ALL SELECT churn_flag, 'engagement_bin', engagement_bin FROM c
), g AS (
  SELECT factor, value, count(*) AS customers, count(*) FILTER (WHERE churn_flag) AS churned FROM long GROUP BY 1, 2
), r AS (
  SELECT factor, value, customers, churned / customers AS rate_in,
         CASE WHEN sum(customers) OVER (PARTITION BY factor) - customers = 0 THEN NULL
              ELSE (sum(churned) OVER (PARTITION BY factor) - churned)
                   / (sum(customers) OVER (PARTITION BY factor) - customers) END AS rate_out
  FROM g
), i AS (
  SELECT *, CASE WHEN rate_out IS NULL OR rate_out = 0 THEN NULL ELSE rate_in / rate_out END AS influence FROM r
)
SELECT factor, value, customers, rate_in, rate_out, influence,
       CAST(row_number() OVER (ORDER BY influence DESC NULLS LAST, factor, value) AS INTEGER) AS rank
FROM i
