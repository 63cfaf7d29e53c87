"""Reference SQL for the incremental per-user aggregates: one batch pass over the log."""

from featurefold.plans.customer_sql import PARSED_LINES

USER_AGGREGATES_SQL = f"""
SELECT user_id, count(*) AS purchase_count, sum(total_price) AS total_spent,
       count(*) FILTER (WHERE total_price < 0) AS refund_txn_count,
       count(DISTINCT date) AS visit_days,
       CAST(strftime(min(date), '%Y%m%d') AS BIGINT) AS first_purchase_date,
       CAST(strftime(max(date), '%Y%m%d') AS BIGINT) AS last_purchase_date
FROM ({PARSED_LINES}) GROUP BY user_id
"""
