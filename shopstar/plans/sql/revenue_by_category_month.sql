-- Sales, units, revenue and profit per category and month.
SELECT p.category, d.year, d.month, count(*) AS sales_count, CAST(sum(f.quantity) AS BIGINT) AS units,
       CAST(sum(f.revenue) AS DECIMAL(22,2)) AS total_revenue, CAST(sum(f.gross_profit) AS DECIMAL(22,2)) AS total_profit
FROM fact_sales f JOIN dim_product p USING (product_id) JOIN dim_date d USING (date_key)
GROUP BY p.category, d.year, d.month
