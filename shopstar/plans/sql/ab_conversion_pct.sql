-- Participants, conversions and conversion percentage per experiment and group.
SELECT e.experiment_name, f.group_name, count(*) AS participants, count(*) FILTER (WHERE f.converted) AS conversions,
       CAST(CAST((2 * count(*) FILTER (WHERE f.converted) * 10000 + count(*)) // (2 * count(*)) AS DECIMAL(20,0))
            * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(10,2)) AS conversion_rate_pct
FROM fact_ab_test f JOIN dim_experiment e USING (experiment_id)
GROUP BY e.experiment_name, f.group_name
