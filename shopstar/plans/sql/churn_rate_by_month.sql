-- Churn counts and rate per year-month of the churn date, with the share of all customers.
SELECT strftime(d.full_date, '%Y-%m') AS year_month, count(DISTINCT f.customer_id) AS customers,
       count(DISTINCT CASE WHEN f.churn_flag THEN f.customer_id END) AS churned,
       CASE WHEN count(DISTINCT CASE WHEN f.churn_flag THEN f.customer_id END) = 0 THEN NULL
            ELSE count(DISTINCT CASE WHEN f.churn_flag THEN f.customer_id END) / count(DISTINCT f.customer_id) END AS churn_rate,
       CASE WHEN count(DISTINCT CASE WHEN f.churn_flag THEN f.customer_id END) = 0 THEN NULL
            ELSE count(DISTINCT CASE WHEN f.churn_flag THEN f.customer_id END)
                 / (SELECT count(DISTINCT customer_id) FROM fact_churn) END AS share_of_all
FROM fact_churn f JOIN dim_date d USING (date_key)
GROUP BY 1
