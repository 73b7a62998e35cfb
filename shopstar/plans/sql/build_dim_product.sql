-- The product dimension.
SELECT product_id, category, product_name, created_at FROM dim_product
