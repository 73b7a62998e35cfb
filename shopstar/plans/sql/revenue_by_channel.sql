-- Sales, revenue and average order revenue per channel.
SELECT c.channel_name, count(*) AS num_sales, CAST(sum(f.revenue) AS DECIMAL(22,2)) AS total_revenue,
       CAST(CAST((2 * CAST(sum(f.revenue) * 100 AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(20,0))
            * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(22,2)) AS avg_order_revenue
FROM fact_sales f JOIN dim_channel c USING (channel_id)
GROUP BY c.channel_name
