-- Pairs of products that at least one buyer in a thousand has both bought.
SELECT product_a, product_b, customers, customers * n / (CAST(a.own AS DOUBLE) * b.own) AS lift
FROM (
  SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS customers
  FROM (SELECT DISTINCT customer_id, product_id FROM fact_sales WHERE customer_id <> 'GUEST') x
  JOIN (SELECT DISTINCT customer_id, product_id FROM fact_sales WHERE customer_id <> 'GUEST') y
    ON x.customer_id = y.customer_id AND x.product_id < y.product_id
  GROUP BY ALL
)
JOIN (SELECT product_id, count(DISTINCT customer_id) AS own FROM fact_sales WHERE customer_id <> 'GUEST' GROUP BY 1) a ON a.product_id = product_a
JOIN (SELECT product_id, count(DISTINCT customer_id) AS own FROM fact_sales WHERE customer_id <> 'GUEST' GROUP BY 1) b ON b.product_id = product_b
CROSS JOIN (SELECT count(DISTINCT customer_id) AS n FROM fact_sales WHERE customer_id <> 'GUEST')
WHERE 1000 * customers >= n
