-- The churn fact.
SELECT customer_id, churn_flag, churn_date, date_key, total_spend, num_orders, engagement_score, satisfaction_score,
       annual_income_usd, last_order_date FROM fact_churn
