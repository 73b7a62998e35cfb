-- Products delivered under more than one (category, name), with the kept version.
WITH pairs AS (
  SELECT product_id, category, product_name, count(*) AS n FROM acc_sales GROUP BY 1, 2, 3
), multi AS (
  SELECT product_id, count(*) AS variants FROM pairs GROUP BY product_id HAVING count(*) > 1
)
SELECT m.product_id, m.variants, p.category AS kept_category, p.product_name AS kept_name,
       CAST(sum(CASE WHEN x.category IS DISTINCT FROM p.category OR x.product_name IS DISTINCT FROM p.product_name
                     THEN x.n ELSE 0 END) AS BIGINT) AS rows_other
FROM multi m JOIN pairs x USING (product_id) LEFT JOIN dim_product p USING (product_id)
GROUP BY m.product_id, m.variants, p.category, p.product_name
