-- One profile per customer: attributes, sales totals, churn snapshot, experiment participation.
SELECT k.customer_id, k.region, k.income_band, k.membership_status, k.first_seen_date, k.is_churned,
       coalesce(s.sales_count, 0) AS sales_count, CAST(coalesce(s.revenue, 0) AS DECIMAL(22,2)) AS revenue,
       s.last_sale_date, c.total_spend, c.num_orders,
       coalesce(a.experiments, 0) AS experiments, coalesce(a.conversions, 0) AS conversions
FROM dim_customer k
LEFT JOIN (SELECT f.customer_id, count(*) AS sales_count, sum(f.revenue) AS revenue, max(d.full_date) AS last_sale_date
           FROM fact_sales f JOIN dim_date d USING (date_key) GROUP BY f.customer_id) s USING (customer_id)
LEFT JOIN fact_churn c USING (customer_id)
LEFT JOIN (SELECT user_id AS customer_id, count(DISTINCT experiment_id) AS experiments,
                  count(*) FILTER (WHERE converted) AS conversions FROM fact_ab_test GROUP BY user_id) a USING (customer_id)
