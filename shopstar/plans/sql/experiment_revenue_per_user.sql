-- A/B revenue per distinct user per group, the difference and its 95% margin.
WITH u AS (
  SELECT e.experiment_name, f.group_name, f.user_id, sum(CAST(f.revenue AS DOUBLE)) AS rev
  FROM fact_ab_test f JOIN dim_experiment e USING (experiment_id) GROUP BY 1, 2, 3
), g AS (
  SELECT experiment_name,
         count(*) FILTER (WHERE group_name = 'control') AS control_users,
         count(*) FILTER (WHERE group_name = 'treatment') AS treatment_users,
         avg(rev) FILTER (WHERE group_name = 'control') AS control_rpu,
         avg(rev) FILTER (WHERE group_name = 'treatment') AS treatment_rpu,
         var_samp(rev) FILTER (WHERE group_name = 'control') AS vc,
         var_samp(rev) FILTER (WHERE group_name = 'treatment') AS vt
  FROM u GROUP BY experiment_name
)
SELECT experiment_name, control_users, treatment_users, control_rpu, treatment_rpu,
       treatment_rpu - control_rpu AS rpu_lift, 1.96 * sqrt(vc / control_users + vt / treatment_users) AS lift_margin
FROM g WHERE control_users > 0 AND treatment_users > 0
