-- The 15 (category, product name) groups with the highest revenue.
SELECT p.category, p.product_name, count(*) AS sales_count,
       CAST(sum(f.revenue) AS DECIMAL(22,2)) AS total_revenue, CAST(sum(f.gross_profit) AS DECIMAL(22,2)) AS total_profit
FROM fact_sales f JOIN dim_product p USING (product_id)
GROUP BY p.category, p.product_name
ORDER BY total_revenue DESC, p.category, p.product_name
LIMIT 15
