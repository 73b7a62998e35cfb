-- Distinct non-NULL values of the slicers.
SELECT DISTINCT slicer, value FROM (
  SELECT 'region' AS slicer, region AS value FROM dim_customer
  UNION ALL SELECT 'membership_status', membership_status FROM dim_customer
  UNION ALL SELECT 'income_band', income_band FROM dim_customer
  UNION ALL SELECT 'experiment_name', experiment_name FROM dim_experiment
  UNION ALL SELECT 'date', strftime(full_date, '%Y-%m-%d') FROM dim_date
) WHERE value IS NOT NULL
