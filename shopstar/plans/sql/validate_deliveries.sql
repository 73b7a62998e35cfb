-- Violating rows per delivery, feed and rule (uses the checked feeds of the star derivation).
SELECT batch_id, feed, rule, count(*) AS rows FROM (
  UNPIVOT (SELECT feed, batch_id, r_too_long AS too_long, r_missing AS missing, r_bad_type AS bad_type,
                  r_out_of_range AS out_of_range, r_bad_value AS bad_value, r_duplicate_key AS duplicate_key,
                  r_no_first_seen AS no_first_seen FROM feed_rules)
  ON too_long, missing, bad_type, out_of_range, bad_value, duplicate_key, no_first_seen
  INTO NAME rule VALUE broken)
WHERE broken
GROUP BY batch_id, feed, rule
