-- The experiment dimension.
SELECT experiment_id, experiment_name, description FROM dim_experiment
