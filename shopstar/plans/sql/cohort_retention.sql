-- Share of each first-seen monthly cohort buying in each month relative to the cohort month.
WITH cust AS (
  SELECT customer_id, first_seen_date FROM dim_customer WHERE first_seen_date IS NOT NULL
), sizes AS (
  SELECT strftime(first_seen_date, '%Y-%m') AS cohort, count(*) AS cohort_size FROM cust GROUP BY 1
), active AS (
  SELECT DISTINCT strftime(c.first_seen_date, '%Y-%m') AS cohort, f.customer_id,
         CAST(12 * (year(d.full_date) - year(c.first_seen_date)) + month(d.full_date) - month(c.first_seen_date) AS INTEGER) AS months_since
  FROM fact_sales f JOIN dim_date d USING (date_key) JOIN cust c USING (customer_id)
)
SELECT a.cohort, a.months_since, s.cohort_size, count(*) AS active, count(*) / s.cohort_size AS retention
FROM active a JOIN sizes s USING (cohort)
GROUP BY a.cohort, a.months_since, s.cohort_size
