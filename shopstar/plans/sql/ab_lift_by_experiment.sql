-- Control and treatment rates, absolute and relative lift per experiment.
WITH g AS (
  SELECT e.experiment_name, f.group_name,
         CASE WHEN count(*) FILTER (WHERE f.converted) = 0 THEN NULL
              ELSE count(*) FILTER (WHERE f.converted) / count(DISTINCT f.user_id) END AS rate
  FROM fact_ab_test f JOIN dim_experiment e USING (experiment_id) GROUP BY 1, 2
), w AS (
  SELECT experiment_name, max(rate) FILTER (WHERE group_name = 'control') AS control_rate,
         max(rate) FILTER (WHERE group_name = 'treatment') AS treatment_rate
  FROM g GROUP BY experiment_name
), l AS (
  SELECT *, CASE WHEN control_rate IS NULL AND treatment_rate IS NULL THEN NULL
                 ELSE coalesce(treatment_rate, 0) - coalesce(control_rate, 0) END AS lift
  FROM w
)
SELECT experiment_name, control_rate, treatment_rate, lift,
       CASE WHEN control_rate IS NULL OR control_rate = 0 THEN NULL ELSE lift / control_rate END AS lift_pct
FROM l
WHERE control_rate IS NOT NULL OR treatment_rate IS NOT NULL OR lift IS NOT NULL
