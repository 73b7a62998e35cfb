-- Sale lines, revenue and gross profit per month.
SELECT d.year, d.month, count(*) AS num_orders, CAST(sum(f.revenue) AS DECIMAL(22,2)) AS total_revenue,
       CAST(sum(f.gross_profit) AS DECIMAL(22,2)) AS total_gross_profit
FROM fact_sales f JOIN dim_date d USING (date_key)
GROUP BY d.year, d.month
