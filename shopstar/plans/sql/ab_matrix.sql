-- Per-user conversion rate with control and treatment side by side.
WITH g AS (
  SELECT e.experiment_name, f.group_name,
         CASE WHEN count(*) FILTER (WHERE f.converted) = 0 THEN NULL
              ELSE count(*) FILTER (WHERE f.converted) / count(DISTINCT f.user_id) END AS rate
  FROM fact_ab_test f JOIN dim_experiment e USING (experiment_id) GROUP BY 1, 2
)
SELECT experiment_name, max(rate) FILTER (WHERE group_name = 'control') AS control,
       max(rate) FILTER (WHERE group_name = 'treatment') AS treatment
FROM g GROUP BY experiment_name
