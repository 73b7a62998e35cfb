-- The churn overview under its slicers: cards, and charts by membership, region and month.
SELECT visual, label, nullif(sum(customers), 0) AS customers, nullif(sum(churned), 0) AS churned,
       CAST(nullif(sum(churned), 0) AS DOUBLE) / nullif(sum(customers), 0) AS churn_rate, CAST(sum(revenue) AS DECIMAL(22,2)) AS churned_revenue
FROM (
  SELECT v.visual, CASE v.visual WHEN 'cards' THEN 'all' WHEN 'membership' THEN membership_status WHEN 'region' THEN region ELSE month END AS label, customers, churned, revenue
  FROM (
    SELECT region, membership_status, strftime(churn_date, '%Y-%m') AS month, 1 AS customers, CAST(churn_flag AS INTEGER) AS churned, NULL AS revenue
    FROM fact_churn JOIN dim_customer USING (customer_id)
    WHERE date_key BETWEEN 20240701 AND 20250630
    UNION ALL
    SELECT region, membership_status, (date_key // 10000) || '-' || lpad(CAST(date_key // 100 % 100 AS VARCHAR), 2, '0'), NULL, NULL, revenue
    FROM fact_sales JOIN dim_customer USING (customer_id) JOIN (SELECT customer_id FROM fact_churn WHERE churn_flag) USING (customer_id)
    WHERE date_key BETWEEN 20240701 AND 20250630
  ), (VALUES ('cards'), ('membership'), ('region'), ('month')) v(visual)
  WHERE region IN ('North', 'South') AND membership_status = 'Standard'
  UNION ALL SELECT 'cards', 'all', NULL, NULL, NULL
)
GROUP BY visual, label
HAVING visual = 'cards' OR nullif(sum(customers), 0) IS NOT NULL OR sum(revenue) IS NOT NULL
