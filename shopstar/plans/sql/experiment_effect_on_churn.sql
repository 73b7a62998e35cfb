-- Churn by experiment group of the customers that were in one group only.
SELECT experiment_name, control_customers, treatment_customers, pc AS control_churn_rate, pt AS treatment_churn_rate, pt - pc AS difference,
       1.96 * sqrt(pc * (1 - pc) / control_customers + pt * (1 - pt) / treatment_customers) AS margin
FROM (
  SELECT experiment_name, count(*) FILTER (WHERE grp = 'control') AS control_customers, count(*) FILTER (WHERE grp = 'treatment') AS treatment_customers,
         avg(CAST(churn_flag AS INTEGER)) FILTER (WHERE grp = 'control') AS pc, avg(CAST(churn_flag AS INTEGER)) FILTER (WHERE grp = 'treatment') AS pt
  FROM (SELECT experiment_id, user_id AS customer_id, min(group_name) AS grp FROM fact_ab_test GROUP BY 1, 2 HAVING min(group_name) = max(group_name))
  JOIN fact_churn USING (customer_id) JOIN dim_experiment USING (experiment_id)
  GROUP BY experiment_name
)
WHERE control_customers > 0 AND treatment_customers > 0
