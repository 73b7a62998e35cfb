-- Sales of each loaded delivery ordered more than 30 days before it landed.
SELECT batch_id, count(s.seq) AS sales_rows,
       count(*) FILTER (WHERE CAST(batch_loaded_at AS DATE) - p_order_date > 30) AS late_rows,
       min(p_order_date) AS oldest_order_date,
       CAST(coalesce(sum(p_revenue) FILTER (WHERE CAST(batch_loaded_at AS DATE) - p_order_date > 30), 0) AS DECIMAL(22,2)) AS late_revenue
FROM accepted LEFT JOIN acc_sales s USING (batch_id) GROUP BY batch_id
