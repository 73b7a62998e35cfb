-- Distinct users, converted rows and per-user conversion rate per experiment.
SELECT e.experiment_name, count(DISTINCT f.user_id) AS test_users, count(*) FILTER (WHERE f.converted) AS conversions,
       CASE WHEN count(*) FILTER (WHERE f.converted) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE f.converted) / count(DISTINCT f.user_id) END AS conversion_rate
FROM fact_ab_test f JOIN dim_experiment e USING (experiment_id)
GROUP BY e.experiment_name
