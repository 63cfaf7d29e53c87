"""Reference SQL of the customer snapshots: every line is compared with every month start."""

MONTHLY_SNAPSHOTS_SQL = """
WITH lines AS (
  SELECT user_id, strptime(date::VARCHAR, '%Y%m%d')::DATE AS day, total_price, item_category_cd_1
  FROM purchase_lines WHERE user_id IS NOT NULL),
starts AS (
  SELECT DISTINCT m::DATE AS as_of
  FROM (SELECT unnest(generate_series(date_trunc('month', min(day)), max(day)::TIMESTAMP,
                                      INTERVAL 1 MONTH)) AS m FROM lines)
  WHERE m::DATE + 29 <= (SELECT max(day) FROM lines))
SELECT as_of, user_id, count(*) AS purchase_count, sum(total_price) AS total_spent,
       count(*) FILTER (total_price < 0) AS refund_txn_count,
       count(DISTINCT day) AS visit_days, count(DISTINCT item_category_cd_1) AS unique_cat1,
       (as_of - max(day))::INT AS recency, (max(day) - min(day))::INT AS purchase_span,
       count(*) FILTER (day >= as_of - 30) AS txns_30d,
       count(*) FILTER (day >= as_of - 90) AS txns_90d,
       coalesce(sum(total_price) FILTER (day >= as_of - 30), 0) AS spent_30d,
       coalesce(sum(total_price) FILTER (day >= as_of - 90), 0) AS spent_90d,
       EXISTS (SELECT 1 FROM lines l WHERE l.user_id = h.user_id
               AND l.day BETWEEN as_of AND as_of + 29)::INT AS returned
FROM starts JOIN lines h ON day < as_of
GROUP BY as_of, h.user_id
"""
