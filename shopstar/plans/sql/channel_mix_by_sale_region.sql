-- Each channel's share of revenue per region of the sale, over the sales the load appended.
WITH g AS (
  SELECT region, channel AS channel_name, count(*) AS sales_count, sum(p_revenue) AS revenue
  FROM acc_sales WHERE coalesce(channel, '') <> '' GROUP BY 1, 2
)
SELECT region, channel_name, sales_count, CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY region) = 0 THEN NULL
            ELSE CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY region) AS DOUBLE) END AS revenue_share
FROM g
