-- Sales by the month in which they are booked: their own, or the oldest one open when their delivery lands.
SELECT greatest(s.sold, s.open) AS booked_month, c.channel_name, count(*) AS sales_count,
       CAST(sum(s.revenue) AS DECIMAL(22,2)) AS revenue, CAST(sum(s.gross_profit) AS DECIMAL(22,2)) AS gross_profit,
       CAST(coalesce(sum(s.revenue) FILTER (s.sold < s.open), 0) AS DECIMAL(22,2)) AS late_revenue
FROM (
  SELECT f.*, strftime(d.full_date, '%Y-%m') AS sold, strftime(CAST(l.loaded_at AS DATE) - 10, '%Y-%m') AS open
  FROM fact_sales f JOIN dim_date d USING (date_key) JOIN load_log l USING (batch_id)
) s JOIN dim_channel c USING (channel_id)
GROUP BY 1, 2
