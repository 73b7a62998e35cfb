-- States of each customer over the loaded deliveries; a sale only adds a customer that is not there yet.
SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS version, region, income_band, membership_status, is_churned,
       loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to
FROM (
  SELECT *, lag(seq) OVER v IS NULL OR (region, income_band, membership_status, is_churned) IS DISTINCT FROM
         (lag(region) OVER v, lag(income_band) OVER v, lag(membership_status) OVER v, lag(is_churned) OVER v) AS starts
  FROM (
    SELECT customer_id, seq, batch_loaded_at AS loaded_at, region, income_band, membership_status, coalesce(churn_flag = '1', false) AS is_churned FROM acc_churn
    UNION ALL
    SELECT customer_id, seq, batch_loaded_at, region, 'Unknown', 'Standard', false
    FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY seq, p_order_date, region) AS turn FROM acc_sales) s
    WHERE turn = 1 AND NOT EXISTS (SELECT 1 FROM acc_churn c WHERE c.customer_id = s.customer_id AND c.seq <= s.seq)
  )
  WINDOW v AS (PARTITION BY customer_id ORDER BY seq)
)
WHERE starts
WINDOW w AS (PARTITION BY customer_id ORDER BY seq)
