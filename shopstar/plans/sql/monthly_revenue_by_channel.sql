-- Sales count, revenue, profit and average order value per month and channel.
SELECT d.year, d.month, trim(any_value(d.month_name)) AS month_name, c.channel_name,
       count(*) AS sales_count,
       CAST(sum(f.revenue) AS DECIMAL(22,2)) AS total_revenue,
       CAST(sum(f.gross_profit) AS DECIMAL(22,2)) AS total_profit,
       CAST(CAST((2 * CAST(sum(f.revenue) * 100 AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(20,0))
            * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(22,2)) AS avg_order_value
FROM fact_sales f JOIN dim_date d USING (date_key) JOIN dim_channel c USING (channel_id)
GROUP BY d.year, d.month, c.channel_name
