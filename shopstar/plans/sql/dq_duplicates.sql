-- Keys occurring more than once in dim_customer and dim_product.
SELECT 'dim_customer: duplicate customer_id' AS check_name,
       (SELECT count(*) FROM (SELECT customer_id FROM dim_customer GROUP BY customer_id HAVING count(*) > 1)) AS issues
UNION ALL SELECT 'dim_product: duplicate product_id',
       (SELECT count(*) FROM (SELECT product_id FROM dim_product GROUP BY product_id HAVING count(*) > 1))
