"""Reference SQL for the formula-score metric jobs, written independently for DuckDB."""

from featurefold.plans.customer_sql import RECENCY_SPAN_SQL, TIME_BUCKETS_SQL

CLASSIFICATION_METRICS_SQL = """
WITH s AS (SELECT Sex, Survived, CASE WHEN Sex = 'female' THEN 0.75 ELSE 0.2 END AS p
           FROM passenger_train),
     g AS (SELECT 'all' AS group_name, * FROM s UNION ALL SELECT Sex AS group_name, * FROM s)
SELECT group_name, count(*) AS rows,
       avg(CASE WHEN (CASE WHEN p >= 0.5 THEN 1 ELSE 0 END) = Survived THEN 1.0 ELSE 0.0 END)
         AS accuracy,
       -avg(Survived * ln(least(greatest(p, 1e-15), 1 - 1e-15))
            + (1 - Survived) * ln(1 - least(greatest(p, 1e-15), 1 - 1e-15))) AS log_loss
FROM g GROUP BY group_name
"""

# AUC by counting every (positive, negative) pair of a group directly.
ROC_AUC_FORMULA_SQL = f"""
WITH b AS ({TIME_BUCKETS_SQL}), r AS ({RECENCY_SPAN_SQL}),
     s AS (SELECT b.user_id, CAST(b.time_bucket AS VARCHAR) AS bucket, t.churn AS y,
                  -r.recency AS score
           FROM b JOIN r USING (user_id) JOIN user_targets t USING (user_id)),
     g AS (SELECT bucket AS group_name, y, score FROM s
           UNION ALL SELECT 'all', y, score FROM s),
     c AS (SELECT group_name, count(*) FILTER (WHERE y = 1) AS n_pos,
                  count(*) FILTER (WHERE y = 0) AS n_neg FROM g GROUP BY group_name),
     w AS (SELECT p.group_name,
                  sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5
                           ELSE 0.0 END) AS wins
           FROM g p JOIN g n ON p.group_name = n.group_name AND p.y = 1 AND n.y = 0
           GROUP BY p.group_name)
SELECT c.group_name, c.n_pos, c.n_neg,
       CASE WHEN c.n_pos > 0 AND c.n_neg > 0 THEN w.wins / (c.n_pos * c.n_neg) END AS auc
FROM c LEFT JOIN w USING (group_name)
"""
