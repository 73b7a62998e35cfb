-- Per loaded delivery: customers inserted from churn, updated, inserted from sales; fact_churn inserts and updates.
WITH ck AS (SELECT DISTINCT customer_id, seq FROM acc_churn),
     sk AS (SELECT DISTINCT customer_id, seq FROM acc_sales),
     first_any AS (SELECT customer_id, min(seq) AS known_seq FROM (SELECT * FROM ck UNION ALL SELECT * FROM sk) GROUP BY 1),
     first_churn AS (SELECT customer_id, min(seq) AS churn_seq FROM ck GROUP BY 1),
     cc AS (
       SELECT ck.seq, count(*) FILTER (WHERE a.known_seq = ck.seq) AS inserted_from_churn,
              count(*) FILTER (WHERE a.known_seq < ck.seq) AS updated,
              count(*) FILTER (WHERE f.churn_seq = ck.seq) AS churn_inserted,
              count(*) FILTER (WHERE f.churn_seq < ck.seq) AS churn_updated
       FROM ck JOIN first_any a USING (customer_id) JOIN first_churn f USING (customer_id) GROUP BY ck.seq),
     sc AS (
       SELECT sk.seq, count(*) FILTER (WHERE a.known_seq = sk.seq) AS inserted_from_sales
       FROM sk JOIN first_any a USING (customer_id)
       WHERE NOT EXISTS (SELECT 1 FROM ck WHERE ck.customer_id = sk.customer_id AND ck.seq = sk.seq)
       GROUP BY sk.seq)
SELECT a.batch_id, coalesce(cc.inserted_from_churn, 0) AS inserted_from_churn, coalesce(cc.updated, 0) AS updated,
       coalesce(sc.inserted_from_sales, 0) AS inserted_from_sales, coalesce(cc.churn_inserted, 0) AS churn_inserted,
       coalesce(cc.churn_updated, 0) AS churn_updated
FROM accepted a LEFT JOIN cc USING (seq) LEFT JOIN sc USING (seq)
