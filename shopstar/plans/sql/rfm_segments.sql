-- Recency, frequency and monetary scores 1-5 per customer with sales, as of 2026-01-01.
WITH c AS (
  SELECT f.customer_id, CAST(DATE '2026-01-01' - max(d.full_date) AS INTEGER) AS recency_days, count(*) AS frequency,
         CAST(sum(f.revenue) AS DECIMAL(22,2)) AS monetary
  FROM fact_sales f JOIN dim_date d USING (date_key) GROUP BY f.customer_id
), n AS (SELECT count(*) AS n FROM c), s AS (
  SELECT c.*,
         CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / n.n) AS INTEGER) AS r_score,
         CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / n.n) AS INTEGER) AS f_score,
         CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / n.n) AS INTEGER) AS m_score
  FROM c, n
)
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS segment FROM s
