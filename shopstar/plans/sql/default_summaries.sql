-- Default column totals and means over the three facts.
SELECT (SELECT CAST(sum(quantity) AS BIGINT) FROM fact_sales) AS sales_quantity,
       (SELECT CAST(sum(revenue) AS DECIMAL(22,2)) FROM fact_sales) AS sales_revenue,
       (SELECT CAST(sum(cogs) AS DECIMAL(22,2)) FROM fact_sales) AS sales_cogs,
       (SELECT CAST(sum(gross_profit) AS DECIMAL(22,2)) FROM fact_sales) AS sales_gross_profit,
       (SELECT CAST(sum(total_spend) AS DECIMAL(22,2)) FROM fact_churn) AS churn_total_spend,
       (SELECT CAST(sum(num_orders) AS BIGINT) FROM fact_churn) AS churn_num_orders,
       (SELECT CAST(sum(revenue) AS DECIMAL(22,2)) FROM fact_ab_test) AS ab_revenue,
       (SELECT avg(CAST(engagement_score AS DOUBLE)) FROM fact_churn) AS avg_engagement,
       (SELECT avg(CAST(satisfaction_score AS DOUBLE)) FROM fact_churn) AS avg_satisfaction
