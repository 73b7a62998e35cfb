-- Month boundaries from first_seen_date to 2026-01-01.
SELECT customer_id, first_seen_date,
       CAST(12 * (2026 - year(first_seen_date)) + (1 - month(first_seen_date)) AS INTEGER) AS tenure_months
FROM dim_customer
