-- Revenue of customers flagged as churned per month of sale, against all revenue.
SELECT strftime(d.full_date, '%Y-%m') AS year_month, CAST(sum(f.revenue) AS DECIMAL(22,2)) AS total_revenue,
       CAST(sum(CASE WHEN c.customer_id IS NOT NULL THEN f.revenue END) AS DECIMAL(22,2)) AS churned_revenue,
       CASE WHEN sum(f.revenue) = 0 THEN NULL
            ELSE CAST(sum(CASE WHEN c.customer_id IS NOT NULL THEN f.revenue END) AS DOUBLE) / CAST(sum(f.revenue) AS DOUBLE) END AS churned_share
FROM fact_sales f JOIN dim_date d USING (date_key)
LEFT JOIN (SELECT customer_id FROM fact_churn WHERE churn_flag) c USING (customer_id)
GROUP BY 1
