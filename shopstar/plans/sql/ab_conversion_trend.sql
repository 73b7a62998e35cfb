-- Daily conversions and per-user rate per experiment and group, with the day's share of the group's users.
WITH t AS (
  SELECT e.experiment_name, f.group_name, count(DISTINCT f.user_id) AS group_users
  FROM fact_ab_test f JOIN dim_experiment e USING (experiment_id) GROUP BY 1, 2
)
SELECT e.experiment_name, d.full_date, f.group_name, count(*) FILTER (WHERE f.converted) AS conversions,
       CASE WHEN count(*) FILTER (WHERE f.converted) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE f.converted) / count(DISTINCT f.user_id) END AS conversion_rate,
       CASE WHEN count(*) FILTER (WHERE f.converted) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE f.converted) / any_value(t.group_users) END AS share_of_group
FROM fact_ab_test f JOIN dim_experiment e USING (experiment_id) JOIN dim_date d USING (date_key)
JOIN t ON t.experiment_name = e.experiment_name AND t.group_name = f.group_name
GROUP BY e.experiment_name, d.full_date, f.group_name
