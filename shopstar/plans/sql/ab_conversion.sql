-- Rows, converted rows and row-based conversion rate per experiment and group.
SELECT e.experiment_name, f.group_name, count(*) AS test_users, count(*) FILTER (WHERE f.converted) AS converts,
       CAST(CAST((2 * count(*) FILTER (WHERE f.converted) * 10000 + count(*)) // (2 * count(*)) AS DECIMAL(20,0))
            * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(10,4)) AS conversion_rate
FROM fact_ab_test f JOIN dim_experiment e USING (experiment_id)
GROUP BY e.experiment_name, f.group_name
