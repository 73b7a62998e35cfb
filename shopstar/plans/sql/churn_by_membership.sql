-- Customers, churn rate (fraction, 4 places) and mean total spend per membership status.
SELECT k.membership_status, count(*) AS customer_count,
       CAST(CAST((2 * count(*) FILTER (WHERE f.churn_flag) * 10000 + count(*)) // (2 * count(*)) AS DECIMAL(20,0))
            * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(10,4)) AS churn_rate,
       CAST(CAST((2 * CAST(sum(f.total_spend) * 100 AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(20,0))
            * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(22,2)) AS avg_total_spend
FROM fact_churn f JOIN dim_customer k USING (customer_id)
GROUP BY k.membership_status
