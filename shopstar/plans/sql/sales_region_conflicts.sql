-- Customers whose sales carry more than one region, with the kept region.
SELECT s.customer_id, s.regions, s.sales, k.region AS kept_region FROM (
  SELECT customer_id, count(DISTINCT region) AS regions, count(*) AS sales FROM acc_sales GROUP BY customer_id
  HAVING count(DISTINCT region) > 1) s LEFT JOIN dim_customer k USING (customer_id)
