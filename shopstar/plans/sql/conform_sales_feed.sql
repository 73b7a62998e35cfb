-- The sales feed typed, blanks and unparsable text as NULL.
SELECT nullif(order_id, '') AS order_id, nullif(customer_id, '') AS customer_id, nullif(product_id, '') AS product_id,
       nullif(channel, '') AS channel, p_order_date AS order_date, nullif(category, '') AS category,
       nullif(product_name, '') AS product_name, nullif(region, '') AS region, p_quantity AS quantity,
       CASE WHEN regexp_full_match(unit_price, '-?[0-9]{1,10}(\.[0-9]+)?') THEN TRY_CAST(unit_price AS DECIMAL(12,2)) END AS unit_price,
       p_revenue AS revenue, p_cost AS cost, p_gross_profit AS gross_profit, batch_id, loaded_at
FROM stg_sales
