-- Row-based conversion per group, lift, its 95% margin and significance per experiment.
WITH g AS (
  SELECT e.experiment_name,
         count(*) FILTER (WHERE f.group_name = 'control') AS n_control,
         count(*) FILTER (WHERE f.group_name = 'treatment') AS n_treatment,
         count(*) FILTER (WHERE f.group_name = 'control' AND f.converted) AS c_control,
         count(*) FILTER (WHERE f.group_name = 'treatment' AND f.converted) AS c_treatment
  FROM fact_ab_test f JOIN dim_experiment e USING (experiment_id) GROUP BY 1
), p AS (
  SELECT experiment_name, n_control, n_treatment, c_control / n_control AS p_control, c_treatment / n_treatment AS p_treatment
  FROM g WHERE n_control > 0 AND n_treatment > 0
)
SELECT *, p_treatment - p_control AS lift,
       1.96 * sqrt(p_control * (1 - p_control) / n_control + p_treatment * (1 - p_treatment) / n_treatment) AS lift_margin,
       abs(p_treatment - p_control) > 1.96 * sqrt(p_control * (1 - p_control) / n_control
                                                 + p_treatment * (1 - p_treatment) / n_treatment) AS significant
FROM p
