-- The customer dimension.
SELECT customer_id, customer_name, region, income_band, membership_status, first_seen_date, last_purchase_date,
       is_churned, created_at, updated_at FROM dim_customer
