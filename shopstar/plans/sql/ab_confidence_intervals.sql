-- Per-user conversion rate with a 95% normal-approximation interval per experiment and group.
WITH g AS (
  SELECT e.experiment_name, f.group_name,
         CASE WHEN count(*) FILTER (WHERE f.converted) = 0 THEN NULL
              ELSE count(*) FILTER (WHERE f.converted) / count(DISTINCT f.user_id) END AS p,
         count(DISTINCT f.ab_test_id) AS n
  FROM fact_ab_test f JOIN dim_experiment e USING (experiment_id) GROUP BY 1, 2
), m AS (
  SELECT *, CASE WHEN p IS NOT NULL AND p BETWEEN 0 AND 1 THEN 1.96 * sqrt(p * (1 - p) / n) END AS ci_margin FROM g
)
SELECT experiment_name, group_name, p AS conversion_rate, n, ci_margin, p - ci_margin AS ci_lower, p + ci_margin AS ci_upper
FROM m
