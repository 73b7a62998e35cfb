-- Segments of at least a hundredth of all customers with more churn than each segment that gives one factor less.
WITH customer AS (
  SELECT membership_status, region, income_band, CAST(CAST(floor(total_spend / 100) * 100 AS BIGINT) AS VARCHAR) AS spend_bin,
         coalesce(CAST(CAST(floor(engagement_score / 10) * 10 AS BIGINT) AS VARCHAR), 'missing') AS engagement_bin, churn_flag
  FROM fact_churn JOIN dim_customer USING (customer_id)
),
segment AS (
  SELECT membership_status, region, income_band, spend_bin, engagement_bin, count(*) AS customers, count(*) FILTER (WHERE churn_flag) AS churned,
         5 - bit_count(grouping(membership_status, region, income_band, spend_bin, engagement_bin)) AS given
  FROM customer GROUP BY CUBE (membership_status, region, income_band, spend_bin, engagement_bin)
  HAVING 100 * count(*) >= (SELECT count(*) FROM customer)
)
SELECT s.membership_status, s.region, s.income_band, s.spend_bin, s.engagement_bin, s.customers, s.churned,
       CAST(s.churned AS DOUBLE) / s.customers AS churn_rate
FROM segment s JOIN segment w ON w.given = s.given - 1
  AND (w.membership_status IS NULL OR w.membership_status = s.membership_status) AND (w.region IS NULL OR w.region = s.region)
  AND (w.income_band IS NULL OR w.income_band = s.income_band) AND (w.spend_bin IS NULL OR w.spend_bin = s.spend_bin)
  AND (w.engagement_bin IS NULL OR w.engagement_bin = s.engagement_bin)
GROUP BY ALL
HAVING bool_and(s.churned * w.customers > w.churned * s.customers)
