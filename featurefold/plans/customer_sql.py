"""Reference SQL for the purchase-log jobs, written independently for DuckDB.

Each constant states what one job in ``featurefold.plans.customer`` returns,
over views named after the raw tables.
"""

PARSED_LINES = """
SELECT * REPLACE (CASE WHEN length(CAST(date AS VARCHAR)) = 8
                       THEN CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) END AS date)
FROM purchase_lines WHERE user_id IS NOT NULL
"""

REFERENCE_DATE_SQL = f"""
SELECT max(date) AS max_date, max(date) + 1 AS as_of FROM ({PARSED_LINES})
"""

SPEND_STATS_SQL = f"""
SELECT user_id, count(*) AS purchase_count, sum(total_price) AS total_spent,
       avg(total_price) AS avg_spent, max(total_price) AS max_spent,
       min(total_price) AS min_spent, stddev_samp(total_price) AS std_spent,
       sum(amount) AS total_items, avg(amount) AS avg_items
FROM ({PARSED_LINES}) GROUP BY user_id
"""

DIVERSITY_COUNTS_SQL = f"""
SELECT user_id, count(DISTINCT date) AS visit_days,
       count(DISTINCT item_category_cd_1) AS unique_cat1,
       count(DISTINCT item_category_cd_2) AS unique_cat2,
       count(DISTINCT item_category_cd_3) AS unique_cat3,
       count(DISTINCT jan_cd) AS unique_products
FROM ({PARSED_LINES}) GROUP BY user_id
"""

RECENCY_SPAN_SQL = f"""
WITH l AS ({PARSED_LINES}), a AS (SELECT max(date) + 1 AS as_of FROM l)
SELECT user_id, min(date) AS first_date, max(date) AS last_date,
       any_value(as_of) - max(date) AS recency, max(date) - min(date) AS span
FROM l, a GROUP BY user_id
"""

PROFILE = ["age_category", "sex", "user_stage", "membership_start_ym", "user_flag_ec",
           "user_flag_1", "user_flag_2", "user_flag_3", "user_flag_4", "user_flag_5",
           "user_flag_6"]


def _latest(c: str) -> str:
    return (f"(array_agg({c} ORDER BY date DESC, {c} DESC) FILTER (WHERE {c} IS NOT NULL))[1]"
            f" AS {c}")


LATEST_PROFILE_SQL = f"""
SELECT user_id, {", ".join(_latest(c) for c in PROFILE)}
FROM ({PARSED_LINES}) GROUP BY user_id
"""

_FIRST_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in
                         ["date", "jan_cd", "total_price", "amount", *PROFILE])

FIRST_PROFILE_SQL = f"""
SELECT user_id, {", ".join(f"(array_agg({c} ORDER BY {_FIRST_ORDER}))[1] AS {c}" for c in
                           ["age_category", "sex", "user_stage", "membership_start_ym",
                            "user_flag_ec", "user_flag_1", "user_flag_6"])}
FROM ({PARSED_LINES}) GROUP BY user_id
"""

REFUND_FEATURES_SQL = f"""
SELECT user_id, count(*) FILTER (WHERE total_price < 0) AS refund_txn_count,
       coalesce(sum(total_price) FILTER (WHERE total_price < 0), 0) AS refund_total_spent,
       (count(*) FILTER (WHERE total_price < 0)) / count(*) AS refund_txn_ratio,
       abs(coalesce(sum(total_price) FILTER (WHERE total_price < 0), 0))
         / nullif(abs(sum(total_price)), 0) AS refund_amount_ratio
FROM ({PARSED_LINES}) GROUP BY user_id
"""

USER_AGGREGATES = f"""
WITH l AS ({PARSED_LINES}), a AS (SELECT max(date) + 1 AS as_of FROM l)
SELECT user_id, count(*) AS purchase_count, sum(total_price) AS total_spent,
  avg(total_price) AS avg_spent, max(total_price) AS max_spent, min(total_price) AS min_spent,
  stddev_samp(total_price) AS std_spent, sum(amount) AS total_items, avg(amount) AS avg_items,
  count(DISTINCT date) AS visit_days,
  CAST(strftime(min(date), '%Y%m%d') AS BIGINT) AS first_purchase_date,
  CAST(strftime(max(date), '%Y%m%d') AS BIGINT) AS last_purchase_date,
  any_value(as_of) - max(date) AS recency,
  count(DISTINCT item_category_cd_1) AS unique_cat1,
  count(DISTINCT item_category_cd_2) AS unique_cat2,
  count(DISTINCT item_category_cd_3) AS unique_cat3,
  count(DISTINCT jan_cd) AS unique_products,
  count(*) FILTER (WHERE total_price < 0) AS refund_txn_count,
  coalesce(sum(total_price) FILTER (WHERE total_price < 0), 0) AS refund_total_spent,
  count(*) FILTER (WHERE date >= as_of - 30 AND date < as_of) AS txns_30d,
  count(*) FILTER (WHERE date >= as_of - 60 AND date < as_of) AS txns_60d,
  count(*) FILTER (WHERE date >= as_of - 90 AND date < as_of) AS txns_90d,
  coalesce(sum(total_price) FILTER (WHERE date >= as_of - 30 AND date < as_of), 0) AS spent_30d,
  coalesce(sum(total_price) FILTER (WHERE date >= as_of - 60 AND date < as_of), 0) AS spent_60d,
  coalesce(sum(total_price) FILTER (WHERE date >= as_of - 90 AND date < as_of), 0) AS spent_90d,
  count(DISTINCT item_category_cd_1) FILTER (WHERE date >= as_of - 30 AND date < as_of)
    AS unique_cat1_30d,
  count(DISTINCT item_category_cd_1) FILTER (WHERE date >= as_of - 90 AND date < as_of)
    AS unique_cat1_90d,
  max(date) - min(date) AS purchase_span,
  {", ".join(_latest(c) for c in PROFILE)}
FROM l, a GROUP BY user_id
"""

DERIVED = """
  total_spent / nullif(visit_days, 0) AS avg_spent_per_visit,
  purchase_count / nullif(visit_days, 0) AS avg_purchases_per_visit,
  purchase_span, visit_days / (purchase_span + 1) AS visit_frequency,
  refund_txn_count / nullif(purchase_count, 0) AS refund_txn_ratio,
  abs(refund_total_spent) / nullif(abs(total_spent), 0) AS refund_amount_ratio,
  txns_30d / nullif(purchase_count, 0) AS txn_share_30d,
  txns_90d / nullif(purchase_count, 0) AS txn_share_90d,
  spent_30d / nullif(total_spent, 0) AS spent_share_30d,
  spent_90d / nullif(total_spent, 0) AS spent_share_90d,
  unique_cat1_30d - unique_cat1_90d AS cat1_diversity_change_30_90,
  unique_cat1_30d / nullif(unique_cat1, 0) AS cat1_recent_ratio
"""

TRAILING_ACTIVITY_SQL = f"""
SELECT user_id, txns_30d, txns_60d, txns_90d, spent_30d, spent_60d, spent_90d,
  txns_30d / purchase_count AS txn_share_30d, txns_90d / purchase_count AS txn_share_90d,
  spent_30d / nullif(total_spent, 0) AS spent_share_30d,
  spent_90d / nullif(total_spent, 0) AS spent_share_90d
FROM ({USER_AGGREGATES})
"""

TRAILING_DIVERSITY_SQL = f"""
SELECT user_id, unique_cat1_30d, unique_cat1_90d, unique_cat1_30d - unique_cat1_90d AS change,
       unique_cat1_30d / nullif(unique_cat1, 0) AS recent_ratio
FROM ({USER_AGGREGATES})
"""

VISIT_RATES_SQL = f"""
SELECT user_id, total_spent / visit_days AS avg_spent_per_visit,
       purchase_count / visit_days AS avg_purchases_per_visit,
       CASE WHEN purchase_span > 0 THEN visit_days / purchase_span ELSE 0 END
         AS frequency_exclusive,
       visit_days / (purchase_span + 1) AS frequency_inclusive
FROM ({USER_AGGREGATES})
"""

LABELLED_USERS = """
SELECT f.*, 'train' AS dataset, CAST(t.churn AS INTEGER) AS target
FROM feats f JOIN user_targets t USING (user_id)
UNION ALL
SELECT f.*, 'test', CAST(NULL AS INTEGER)
FROM feats f WHERE user_id IN (SELECT user_id FROM submission_users)
"""

LABEL_JOIN_SQL = f"""
WITH feats AS (SELECT user_id, count(*) AS purchase_count FROM ({PARSED_LINES}) GROUP BY 1)
SELECT user_id, dataset, target, purchase_count FROM ({LABELLED_USERS})
"""

_MART_DOUBLES = [
    "total_spent", "avg_spent", "max_spent", "min_spent", "std_spent", "total_items",
    "avg_items", "refund_total_spent", "spent_30d", "spent_60d", "spent_90d",
    "avg_spent_per_visit", "avg_purchases_per_visit", "visit_frequency", "refund_txn_ratio",
    "refund_amount_ratio", "txn_share_30d", "txn_share_90d", "spent_share_30d",
    "spent_share_90d", "cat1_recent_ratio", "membership_start_ym", "user_flag_ec",
    "user_flag_1", "user_flag_2", "user_flag_3", "user_flag_4", "user_flag_5", "user_flag_6"]

_MART_ORDER = [
    "user_id", "dataset", "target", "purchase_count", "total_spent", "avg_spent", "max_spent",
    "min_spent", "std_spent", "total_items", "avg_items", "visit_days", "first_purchase_date",
    "last_purchase_date", "recency", "unique_cat1", "unique_cat2", "unique_cat3",
    "unique_products", "refund_txn_count", "refund_total_spent", "txns_30d", "txns_60d",
    "txns_90d", "spent_30d", "spent_60d", "spent_90d", "unique_cat1_30d", "unique_cat1_90d",
    "avg_spent_per_visit", "avg_purchases_per_visit", "purchase_span", "visit_frequency",
    "refund_txn_ratio", "refund_amount_ratio", "txn_share_30d", "txn_share_90d",
    "spent_share_30d", "spent_share_90d", "cat1_diversity_change_30_90", "cat1_recent_ratio",
    *PROFILE]


def _mart_value(c: str) -> str:
    if c in ("age_category", "sex", "user_stage"):
        return f"coalesce({c}, 'Unknown') AS {c}"
    if c in _MART_DOUBLES:
        return (f"coalesce(CAST({c} AS DOUBLE), (SELECT quantile_cont(CAST({c} AS DOUBLE), 0.5) "
                f"FROM rows WHERE dataset = 'train')) AS {c}")
    return c


FEATURE_MART_SQL = f"""
WITH agg AS ({USER_AGGREGATES}),
     feats AS (SELECT * EXCLUDE (purchase_span), {DERIVED} FROM agg),
     rows AS ({LABELLED_USERS})
SELECT {", ".join(_mart_value(c) for c in _MART_ORDER)} FROM rows
"""

TIME_BUCKETS_SQL = f"""
WITH u AS (SELECT user_id, max(date) AS last_purchase_date FROM ({PARSED_LINES})
           WHERE user_id IN (SELECT user_id FROM user_targets) GROUP BY 1),
     r AS (SELECT *, row_number() OVER (ORDER BY last_purchase_date, user_id) AS rank,
                  count(*) OVER () AS n FROM u)
SELECT user_id, last_purchase_date, rank,
       CASE WHEN n <= 1 THEN 0
            ELSE greatest(0, CAST(ceil((rank - 1) * 5 / (n - 1)) AS INTEGER) - 1) END
         AS time_bucket
FROM r
"""

BUCKET_FOLDS_SQL = f"""
WITH b AS (SELECT t.user_id, t.time_bucket, l.churn
           FROM ({TIME_BUCKETS_SQL}) t JOIN user_targets l USING (user_id)),
     f(fold) AS (VALUES (1), (2), (3), (4)),
     ok AS (SELECT fold FROM f
            WHERE EXISTS (SELECT 1 FROM b WHERE b.time_bucket < f.fold)
              AND EXISTS (SELECT 1 FROM b WHERE b.time_bucket = f.fold AND churn = 1)
              AND EXISTS (SELECT 1 FROM b WHERE b.time_bucket = f.fold AND churn = 0))
SELECT user_id, fold, CASE WHEN time_bucket < fold THEN 'train' ELSE 'valid' END AS role
FROM b JOIN ok ON b.time_bucket <= ok.fold
"""

KEY_OVERLAP_SQL = """
WITH lg AS (SELECT DISTINCT user_id FROM purchase_lines),
     tr AS (SELECT DISTINCT user_id FROM user_targets),
     te AS (SELECT DISTINCT user_id FROM submission_users)
SELECT 'log' AS name, (SELECT count(*) FROM lg) AS size
UNION ALL SELECT 'train', (SELECT count(*) FROM tr)
UNION ALL SELECT 'test', (SELECT count(*) FROM te)
UNION ALL SELECT 'log&train', (SELECT count(*) FROM lg JOIN tr USING (user_id))
UNION ALL SELECT 'log&test', (SELECT count(*) FROM lg JOIN te USING (user_id))
UNION ALL SELECT 'train&test', (SELECT count(*) FROM tr JOIN te USING (user_id))
"""

LOG_QUALITY_CHECKS_SQL = """
WITH c AS (
  SELECT 'purchase_lines' AS table_name, 'not_null' AS "check", 'user_id' AS "column",
         count(*) FILTER (WHERE user_id IS NULL) AS failures, 'error' AS severity
  FROM purchase_lines
  UNION ALL SELECT 'purchase_lines', 'not_null', 'date', count(*) FILTER (WHERE date IS NULL), 'error' FROM purchase_lines
  UNION ALL SELECT 'purchase_lines', 'not_null', 'total_price', count(*) FILTER (WHERE total_price IS NULL), 'error' FROM purchase_lines
  UNION ALL SELECT 'purchase_lines', 'not_null', 'amount', count(*) FILTER (WHERE amount IS NULL), 'error' FROM purchase_lines
  UNION ALL SELECT 'purchase_lines', 'accepted_values', 'user_stage',
    count(DISTINCT user_stage) FILTER (WHERE user_stage NOT IN ('bronze', 'silver', 'gold', 'platinum')), 'warn' FROM purchase_lines
  UNION ALL SELECT 'purchase_lines', 'duplicate_rows', NULL,
    (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM purchase_lines GROUP BY ALL_COLUMNS)), 'error'
  UNION ALL SELECT 'purchase_lines', 'valid_date', 'date',
    count(*) FILTER (WHERE date IS NOT NULL AND (length(CAST(date AS VARCHAR)) <> 8
      OR try_strptime(CAST(date AS VARCHAR), '%Y%m%d') IS NULL)), 'error' FROM purchase_lines
  UNION ALL SELECT 'user_targets', 'not_null', 'user_id', count(*) FILTER (WHERE user_id IS NULL), 'error' FROM user_targets
  UNION ALL SELECT 'user_targets', 'not_null', 'churn', count(*) FILTER (WHERE churn IS NULL), 'error' FROM user_targets
  UNION ALL SELECT 'user_targets', 'unique', 'user_id', (SELECT count(*) FROM (SELECT user_id FROM user_targets WHERE user_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)), 'error'
  UNION ALL SELECT 'user_targets', 'accepted_values', 'churn', count(DISTINCT churn) FILTER (WHERE churn NOT IN (0, 1)), 'error' FROM user_targets
  UNION ALL SELECT 'submission_users', 'unique', 'user_id', (SELECT count(*) FROM (SELECT user_id FROM submission_users WHERE user_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)), 'error'
)
SELECT table_name, "check", "column", failures, severity,
       CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END
         AS status
FROM c
""".replace("ALL_COLUMNS", ", ".join([
    "date", "user_id", "jan_cd", "item_category_cd_1", "item_category_cd_2", "item_category_cd_3",
    "item_category_name", "total_price", "amount", "age_category", "sex", "user_stage",
    "membership_start_ym", "user_flag_ec", "user_flag_1", "user_flag_2", "user_flag_3",
    "user_flag_4", "user_flag_5", "user_flag_6"]))

BASE_FEATURES_SQL = f"""
WITH pl AS (SELECT * REPLACE (CASE WHEN length(CAST(date AS VARCHAR)) = 8
              THEN CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) END AS date)
            FROM purchase_lines),
     a AS (SELECT max(date) + 1 AS as_of FROM pl),
     feats AS (
       SELECT user_id, count(*) AS purchase_count, sum(total_price) AS total_spent,
         count(DISTINCT date) AS visit_days, any_value(as_of) - max(date) AS recency,
         CASE WHEN max(date) - min(date) > 0
              THEN count(DISTINCT date) / (max(date) - min(date)) ELSE 0 END AS visit_frequency,
         count(*) FILTER (WHERE total_price < 0) AS refund_txn_count,
         count(*) FILTER (WHERE date >= as_of - 30 AND date < as_of) AS txns_30d,
         coalesce(sum(total_price) FILTER (WHERE date >= as_of - 90 AND date < as_of), 0)
           AS spent_90d,
         {_latest("user_stage")}
       FROM pl, a WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT user_id, dataset, target, purchase_count, total_spent, visit_days, recency,
       visit_frequency, refund_txn_count, txns_30d, spent_90d,
       coalesce(user_stage, 'Unknown') AS user_stage
FROM ({LABELLED_USERS})
"""
