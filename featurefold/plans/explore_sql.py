"""Reference SQL for the exploration reports, written independently for DuckDB.

Each constant states what one job in ``featurefold.plans.explore`` returns,
over views named after the raw tables.
"""

from featurefold.sources.tables import SCHEMAS

# Spark's type names for the declared column types.
SPARK_TYPE_NAMES = {"bigint": "long", "int": "integer", "double": "double", "string": "string",
                    "date": "date", "boolean": "boolean"}


def _overview(table: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{c}' AS \"column\", '{SPARK_TYPE_NAMES[t]}' AS data_type,"
        f" count(*) AS rows, count(\"{c}\") AS non_null FROM {table}"
        for c, t in SCHEMAS[table])


TABLE_OVERVIEW_SQL = "\nUNION ALL\n".join(_overview(t) for t in SCHEMAS)


def _nulls(table: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{c}' AS \"column\", "
        f"count(*) FILTER (WHERE \"{c}\" IS NULL) AS nulls, "
        f"100.0 * count(*) FILTER (WHERE \"{c}\" IS NULL) / count(*) AS pct FROM {table}"
        for c, _ in SCHEMAS[table])


MISSING_REPORT_SQL = ("SELECT * FROM (" + "\nUNION ALL\n".join(_nulls(t) for t in SCHEMAS)
                      + ") WHERE nulls > 0")


def _describe(measure: str, table: str, col: str, group: str | None) -> str:
    stats = (f"count({col}) AS count, avg({col}) AS mean, stddev_samp({col}) AS std, "
             f"min({col}) AS min, quantile_cont({col}, 0.25) AS q25, "
             f"quantile_cont({col}, 0.5) AS median, quantile_cont({col}, 0.75) AS q75, "
             f"max({col}) AS max, sum({col}) AS sum")
    overall = (f"SELECT '{measure}' AS measure, CAST(NULL AS VARCHAR) AS group_value, {stats} "
               f"FROM {table}")
    if group is None:
        return overall
    return (overall + f"\nUNION ALL\nSELECT '{measure}', CAST({group} AS VARCHAR), {stats} "
            f"FROM {table} GROUP BY {group}")


DESCRIBE_NUMERIC_SQL = "\nUNION ALL\n".join([
    _describe("total_price", "purchase_lines", "total_price", None),
    _describe("amount", "purchase_lines", "amount", None),
    _describe("Age", "passenger_train", "Age", "Pclass"),
    _describe("Fare", "passenger_train", "Fare", "Pclass"),
    _describe("sales", "store_family_days", "sales", "family"),
])

COLUMN_CARDINALITY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS \"column\", count(DISTINCT \"{c}\") AS distinct_values "
    f"FROM {t}"
    for t in ("purchase_lines", "store_family_days") for c, _ in SCHEMAS[t])


def _value_counts(table: str, col: str) -> str:
    return (f"SELECT '{col}' AS \"column\", CAST(\"{col}\" AS VARCHAR) AS value, count(*) AS n, "
            f"count(*) / (SELECT count(*) FROM {table}) AS share FROM {table} GROUP BY 2")


VALUE_COUNTS_SQL = "\nUNION ALL\n".join(
    [_value_counts("purchase_lines", c)
     for c in ("age_category", "sex", "user_stage", "item_category_cd_1")]
    + [_value_counts("passenger_train", c) for c in ("Embarked", "Pclass", "Sex")]
    + [_value_counts("holiday_events", c) for c in ("type", "locale")])

CLASS_BALANCE_SQL = """
SELECT 'churn' AS label, count(*) AS total, count(*) FILTER (WHERE churn = 1) AS positives,
       count(*) FILTER (WHERE churn = 0) AS negatives,
       count(*) FILTER (WHERE churn = 1) / count(*) AS rate
FROM user_targets
UNION ALL
SELECT 'survived', count(*), count(*) FILTER (WHERE Survived = 1),
       count(*) FILTER (WHERE Survived = 0), count(*) FILTER (WHERE Survived = 1) / count(*)
FROM passenger_train
"""

USERS_BY_SEGMENT_SQL = """
SELECT 'age_category' AS attribute, age_category AS value, count(DISTINCT user_id) AS users
FROM purchase_lines WHERE user_id IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'sex', sex, count(DISTINCT user_id) FROM purchase_lines WHERE user_id IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'user_stage', user_stage, count(DISTINCT user_id) FROM purchase_lines
WHERE user_id IS NOT NULL GROUP BY 2
"""

GROUP_TOTAL_SUMMARY_SQL = """
WITH u AS (SELECT sum(total_price) AS t FROM purchase_lines WHERE user_id IS NOT NULL
           GROUP BY user_id),
     d AS (SELECT sum(sales) AS t FROM store_family_days GROUP BY date)
SELECT 'user_spend' AS summary, count(*) AS groups, avg(t) AS mean,
       quantile_cont(t, 0.5) AS median, min(t) AS min, max(t) AS max FROM u
UNION ALL
SELECT 'daily_sales', count(*), avg(t), quantile_cont(t, 0.5), min(t), max(t) FROM d
"""

LOG_PREVIEW_SQL = """
SELECT date, user_id, jan_cd, total_price, amount FROM purchase_lines
ORDER BY date NULLS LAST, user_id NULLS LAST, jan_cd NULLS LAST, total_price NULLS LAST,
         amount NULLS LAST
LIMIT 10
"""

TARGET_RATE_SQL = """
WITH t AS (SELECT *, CASE WHEN Age IS NULL THEN NULL WHEN Age <= 12 THEN 0 WHEN Age <= 18 THEN 1
                          WHEN Age <= 35 THEN 2 WHEN Age <= 60 THEN 3 ELSE 4 END AS band
           FROM passenger_train)
SELECT 'pclass' AS grouping, CAST(Pclass AS VARCHAR) AS value, sum(Survived) AS survived,
       count(*) AS rows, sum(Survived) / count(*) AS rate FROM t GROUP BY 2
UNION ALL
SELECT 'sex', Sex, sum(Survived), count(*), sum(Survived) / count(*) FROM t GROUP BY 2
UNION ALL
SELECT 'pclass_sex', CAST(Pclass AS VARCHAR) || '|' || Sex, sum(Survived), count(*),
       sum(Survived) / count(*) FROM t GROUP BY 2
UNION ALL
SELECT 'age_group', CAST(band AS VARCHAR), sum(Survived), count(*), sum(Survived) / count(*)
FROM t GROUP BY 2
"""

CROSSTAB_SQL = """
SELECT 'pclass' AS dimension, CAST(Pclass AS VARCHAR) AS value,
       count(*) FILTER (WHERE Survived = 0) AS n0, count(*) FILTER (WHERE Survived = 1) AS n1
FROM passenger_train GROUP BY 2
UNION ALL
SELECT 'sex', Sex, count(*) FILTER (WHERE Survived = 0), count(*) FILTER (WHERE Survived = 1)
FROM passenger_train GROUP BY 2
"""


def _hist(measure: str, col: str, bins: int) -> str:
    return f"""
SELECT '{measure}' AS measure, survived, bin,
       lo_ + (bin - 1) * (hi_ - lo_) / {bins} AS lo,
       CASE WHEN bin = {bins} THEN hi_ ELSE lo_ + bin * (hi_ - lo_) / {bins} END AS hi,
       count(*) AS n
FROM (SELECT Survived AS survived, lo_, hi_,
             CASE WHEN hi_ = lo_ THEN 1
                  ELSE least({bins}, CAST(floor(({col} - lo_) * {bins} / (hi_ - lo_)) AS INTEGER) + 1)
             END AS bin
      FROM passenger_train JOIN (SELECT Survived AS s, min({col}) AS lo_, max({col}) AS hi_
                                 FROM passenger_train WHERE {col} IS NOT NULL GROUP BY 1) r
           ON Survived = r.s
      WHERE {col} IS NOT NULL)
GROUP BY survived, bin, lo_, hi_
"""


HISTOGRAM_SQL = _hist("age", "Age", 30) + "UNION ALL" + _hist("fare", "Fare", 50)


def _box(measure: str, col: str) -> str:
    return f"""
SELECT '{measure}' AS measure, v.Pclass AS pclass, q1, med AS median, q3,
       min({col}) FILTER (WHERE {col} >= q1 - 1.5 * (q3 - q1)) AS lower,
       max({col}) FILTER (WHERE {col} <= q3 + 1.5 * (q3 - q1)) AS upper,
       count(*) FILTER (WHERE {col} < q1 - 1.5 * (q3 - q1) OR {col} > q3 + 1.5 * (q3 - q1))
         AS outliers
FROM (SELECT Pclass, {col} FROM passenger_train UNION ALL SELECT Pclass, {col} FROM passenger_test) v
JOIN (SELECT Pclass, quantile_cont({col}, 0.25) AS q1, quantile_cont({col}, 0.5) AS med,
             quantile_cont({col}, 0.75) AS q3
      FROM (SELECT Pclass, {col} FROM passenger_train UNION ALL
            SELECT Pclass, {col} FROM passenger_test) GROUP BY Pclass) q ON v.Pclass = q.Pclass
WHERE {col} IS NOT NULL
GROUP BY v.Pclass, q1, med, q3
"""


BOX_STATS_SQL = _box("age", "Age") + "UNION ALL" + _box("fare", "Fare")

AGE_DENSITY_SQL = """
WITH g AS (SELECT Survived AS survived, count(Age) AS n, stddev_samp(Age) AS s, min(Age) AS lo,
                  max(Age) AS hi FROM passenger_train WHERE Age IS NOT NULL GROUP BY 1),
     h AS (SELECT *, s * pow(n, -0.2) AS bw FROM g WHERE n >= 2 AND s > 0),
     grid AS (SELECT survived, n, bw, p AS point,
                     (lo - 3 * bw) + p * ((hi + 3 * bw) - (lo - 3 * bw)) / 99 AS x
              FROM h, range(100) t(p))
SELECT grid.survived, CAST(point AS INTEGER) AS point, x,
       sum(exp(-pow((x - Age) / bw, 2) / 2)) / (n * bw * sqrt(2 * pi())) AS density
FROM grid JOIN passenger_train pt ON pt.Survived = grid.survived AND pt.Age IS NOT NULL
GROUP BY grid.survived, point, x, n, bw
"""

_CORR_COLS = ["Survived", "Pclass", "Age", "SibSp", "Parch", "Fare"]

CORRELATION_MATRIX_SQL = ("WITH p AS (" + "\nUNION ALL\n".join(
    f"SELECT '{x}' AS x, '{y}' AS y, count(*) FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL)"
    f" AS n, covar_samp({x}, {y}) / nullif(stddev_samp(CASE WHEN {y} IS NOT NULL THEN {x} END)"
    f" * stddev_samp(CASE WHEN {x} IS NOT NULL THEN {y} END), 0) AS r FROM passenger_train"
    for x in _CORR_COLS for y in _CORR_COLS) + """)
SELECT x, y, n, r,
       CASE WHEN y = 'Survived' AND x <> 'Survived'
            THEN CAST(row_number() OVER (PARTITION BY y = 'Survived' AND x <> 'Survived'
                                         ORDER BY abs(r) DESC NULLS LAST, x) AS INTEGER) END
         AS rank_vs_target
FROM p
""")

MISSING_PATTERNS_SQL = """
SELECT Age IS NULL AS age_null, Fare IS NULL AS fare_null, Cabin IS NULL AS cabin_null,
       Embarked IS NULL AS embarked_null, count(*) AS n
FROM (SELECT Age, Fare, Cabin, Embarked FROM passenger_train
      UNION ALL SELECT Age, Fare, Cabin, Embarked FROM passenger_test)
GROUP BY 1, 2, 3, 4
"""
