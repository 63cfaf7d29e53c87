"""Reference SQL for the passenger jobs, written independently for DuckDB.

Each constant states what one job in ``featurefold.plans.passenger`` returns,
over views named after the raw tables.
"""

STACKED = """
SELECT *, 'train' AS dataset FROM passenger_train
UNION ALL BY NAME
SELECT *, 'test' AS dataset FROM passenger_test
"""

TITLED = f"""
SELECT *, coalesce(regexp_extract(Name, ' ([A-Za-z]+)\\.', 1), '') AS raw_title,
  CASE WHEN regexp_extract(Name, ' ([A-Za-z]+)\\.', 1) IN ('Mlle', 'Ms') THEN 'Miss'
       WHEN regexp_extract(Name, ' ([A-Za-z]+)\\.', 1) = 'Mme' THEN 'Mrs'
       WHEN regexp_extract(Name, ' ([A-Za-z]+)\\.', 1) IN ('Mr', 'Miss', 'Mrs', 'Master')
         THEN regexp_extract(Name, ' ([A-Za-z]+)\\.', 1)
       ELSE 'Rare' END AS title
FROM ({STACKED})
"""

TITLE_SQL = f"SELECT PassengerId, raw_title, title FROM ({TITLED})"

HOUSEHOLD_SQL = f"""
SELECT PassengerId, SibSp + Parch + 1 AS family_size,
       CASE WHEN SibSp + Parch + 1 = 1 THEN 0 WHEN SibSp + Parch + 1 BETWEEN 2 AND 4 THEN 1
            ELSE 2 END AS family_category,
       CASE WHEN SibSp + Parch + 1 = 1 THEN 1 ELSE 0 END AS is_alone
FROM ({STACKED})
"""

AGE_FILLED = f"""
WITH t AS ({TITLED}),
     mt AS (SELECT title, quantile_cont(Age, 0.5) AS m FROM t WHERE Age IS NOT NULL
            AND title IS NOT NULL GROUP BY title),
     ms AS (SELECT Sex, Pclass, quantile_cont(Age, 0.5) AS m FROM t WHERE Age IS NOT NULL
            GROUP BY Sex, Pclass),
     mg AS (SELECT quantile_cont(Age, 0.5) AS m FROM t)
SELECT t.*, coalesce(t.Age, mt.m, ms.m, mg.m) AS age_filled,
       CASE WHEN t.Age IS NOT NULL THEN 'value' WHEN mt.m IS NOT NULL THEN 'title'
            WHEN ms.m IS NOT NULL THEN 'sex_class' WHEN mg.m IS NOT NULL THEN 'global' END
         AS age_source
FROM t LEFT JOIN mt ON t.title = mt.title
       LEFT JOIN ms ON t.Sex = ms.Sex AND t.Pclass = ms.Pclass, mg
"""

AGE_FILL_SQL = f"SELECT PassengerId, age_filled, age_source FROM ({AGE_FILLED})"

AGE_BINS_SQL = f"""
SELECT PassengerId, CASE WHEN Age IS NULL THEN NULL WHEN Age <= 12 THEN 0 WHEN Age <= 18 THEN 1
                         WHEN Age <= 35 THEN 2 WHEN Age <= 60 THEN 3 ELSE 4 END AS age_group
FROM ({STACKED})
"""

FARE_NTILE_SQL = f"""
SELECT PassengerId, CAST(ntile(4) OVER (ORDER BY Fare, PassengerId) - 1 AS INTEGER) AS fare_band
FROM ({STACKED}) WHERE Fare IS NOT NULL
"""

FARE_QUANTILE_SQL = f"""
WITH s AS ({STACKED}),
     e AS (SELECT list_distinct([quantile_cont(Fare, 0.25), quantile_cont(Fare, 0.5),
                                 quantile_cont(Fare, 0.75)]) AS edges FROM s)
SELECT PassengerId, CASE WHEN Fare IS NULL THEN NULL
                         ELSE len(list_filter(edges, lambda x: x < Fare)) END AS fare_band
FROM s, e
"""

TICKET_GROUP_SQL = f"""
WITH s AS ({STACKED})
SELECT PassengerId, CASE WHEN Ticket IS NULL THEN 1
                         ELSE count(*) OVER (PARTITION BY Ticket) END AS ticket_group_size
FROM s
"""

PORT_MODE_SQL = f"""
WITH m AS (SELECT Embarked FROM passenger_train WHERE Embarked IS NOT NULL
           GROUP BY Embarked ORDER BY count(*) DESC, Embarked LIMIT 1)
SELECT PassengerId, coalesce(s.Embarked, (SELECT Embarked FROM m)) AS embarked_filled
FROM ({STACKED}) s
"""

FARE_FILLED = f"""
WITH s AS ({STACKED}),
     g AS (SELECT Pclass, Embarked, quantile_cont(Fare, 0.5) AS m FROM s
           WHERE Fare IS NOT NULL AND Embarked IS NOT NULL GROUP BY 1, 2),
     a AS (SELECT quantile_cont(Fare, 0.5) AS m FROM s)
SELECT s.PassengerId, coalesce(s.Fare, g.m, a.m) AS fare_filled
FROM s LEFT JOIN g ON s.Pclass = g.Pclass AND s.Embarked = g.Embarked, a
"""

FARE_FILL_SQL = FARE_FILLED

INTERACTION_SQL = f"""
SELECT PassengerId,
  CASE WHEN Sex = 'female' AND Pclass IN (1, 2) THEN 1 WHEN Sex = 'female' AND Pclass = 3 THEN 2
       WHEN Sex = 'male' AND Pclass = 1 THEN 3 ELSE 4 END AS sex_class,
  CASE WHEN age_filled <= 12 AND Pclass IN (1, 2) THEN 0
       WHEN age_filled <= 12 AND Pclass = 3 THEN 1 ELSE 2 END AS child_class
FROM ({AGE_FILLED})
"""

ENTITY_MART_SQL = f"""
WITH a AS ({AGE_FILLED}),
     f AS ({FARE_FILLED}),
     m AS (SELECT Embarked FROM passenger_train WHERE Embarked IS NOT NULL
           GROUP BY Embarked ORDER BY count(*) DESC, Embarked LIMIT 1),
     j AS (SELECT a.*, f.fare_filled, coalesce(a.Embarked, (SELECT Embarked FROM m)) AS port,
                  CASE WHEN a.Ticket IS NULL THEN 1
                       ELSE count(*) OVER (PARTITION BY a.Ticket) END AS tg
           FROM a JOIN f USING (PassengerId))
SELECT PassengerId, dataset, Survived AS survived, Pclass AS pclass,
  CASE Sex WHEN 'male' THEN 0 WHEN 'female' THEN 1 END AS sex_encoded,
  CASE title WHEN 'Mr' THEN 0 WHEN 'Miss' THEN 1 WHEN 'Mrs' THEN 2 WHEN 'Master' THEN 3
             WHEN 'Rare' THEN 4 END AS title_encoded,
  age_filled,
  CASE WHEN age_filled IS NULL THEN NULL WHEN age_filled <= 12 THEN 0 WHEN age_filled <= 18 THEN 1
       WHEN age_filled <= 35 THEN 2 WHEN age_filled <= 60 THEN 3 ELSE 4 END AS age_group,
  CASE WHEN age_filled <= 12 THEN 1 ELSE 0 END AS is_child,
  SibSp + Parch + 1 AS family_size,
  CASE WHEN SibSp + Parch + 1 = 1 THEN 0 WHEN SibSp + Parch + 1 BETWEEN 2 AND 4 THEN 1
       ELSE 2 END AS family_category,
  CASE WHEN SibSp + Parch + 1 = 1 THEN 1 ELSE 0 END AS is_alone,
  fare_filled,
  CAST(ntile(4) OVER (ORDER BY fare_filled, PassengerId) - 1 AS INTEGER) AS fare_band,
  CASE port WHEN 'C' THEN 0 WHEN 'Q' THEN 1 WHEN 'S' THEN 2 END AS embarked_encoded,
  CASE WHEN Cabin IS NOT NULL THEN 1 ELSE 0 END AS has_cabin,
  coalesce(substr(Cabin, 1, 1), 'U') AS deck,
  tg AS ticket_group_size
FROM j
"""

ENTITY_BASIC_SQL = f"""
WITH s AS (SELECT *, CASE WHEN regexp_extract(Name, ' ([A-Za-z]+)\\.', 1) = '' THEN NULL
                     WHEN regexp_extract(Name, ' ([A-Za-z]+)\\.', 1) IN ('Mlle', 'Ms') THEN 'Miss'
                     WHEN regexp_extract(Name, ' ([A-Za-z]+)\\.', 1) = 'Mme' THEN 'Mrs'
                     WHEN regexp_extract(Name, ' ([A-Za-z]+)\\.', 1)
                          IN ('Mr', 'Miss', 'Mrs', 'Master')
                       THEN regexp_extract(Name, ' ([A-Za-z]+)\\.', 1)
                     ELSE 'Rare' END AS title
           FROM ({STACKED})),
     tr AS (SELECT * FROM s WHERE dataset = 'train'),
     mt AS (SELECT title, quantile_cont(Age, 0.5) AS m FROM tr
            WHERE Age IS NOT NULL AND title IS NOT NULL GROUP BY title),
     mg AS (SELECT quantile_cont(Age, 0.5) AS m FROM tr),
     fm AS (SELECT quantile_cont(Fare, 0.5) AS m FROM tr),
     pm AS (SELECT Embarked FROM tr WHERE Embarked IS NOT NULL
            GROUP BY Embarked ORDER BY count(*) DESC, Embarked LIMIT 1),
     x AS (SELECT s.*, coalesce(s.Age, mt.m, mg.m) AS age_filled,
                  coalesce(s.Fare, fm.m) AS fare_f,
                  coalesce(s.Embarked, (SELECT Embarked FROM pm)) AS port
           FROM s LEFT JOIN mt ON s.title = mt.title, mg, fm),
     e AS (SELECT list_distinct([quantile_cont(fare_f, 0.25), quantile_cont(fare_f, 0.5),
                                 quantile_cont(fare_f, 0.75)]) AS edges FROM x)
SELECT PassengerId, dataset, Pclass AS pclass,
  CASE Sex WHEN 'male' THEN 0 WHEN 'female' THEN 1 END AS sex_encoded,
  CASE title WHEN 'Mr' THEN 0 WHEN 'Miss' THEN 1 WHEN 'Mrs' THEN 2 WHEN 'Master' THEN 3
             WHEN 'Rare' THEN 4 END AS title_encoded,
  age_filled,
  CASE WHEN age_filled IS NULL THEN NULL WHEN age_filled <= 12 THEN 0 WHEN age_filled <= 18 THEN 1
       WHEN age_filled <= 35 THEN 2 WHEN age_filled <= 60 THEN 3 ELSE 4 END AS age_band,
  SibSp + Parch + 1 AS family_size,
  CASE WHEN SibSp + Parch + 1 = 1 THEN 1 ELSE 0 END AS is_alone,
  CASE WHEN fare_f IS NULL THEN NULL ELSE len(list_filter(edges, lambda v: v < fare_f)) END
    AS fare_band,
  CASE port WHEN 'C' THEN 0 WHEN 'Q' THEN 1 WHEN 'S' THEN 2 END AS embarked_encoded
FROM x, e
"""


def _check_sql(table: str, not_null: list[str], accepted: list[tuple[str, str, str]]) -> str:
    parts = [f"SELECT '{table}' AS table_name, 'not_null' AS \"check\", '{c}' AS \"column\", "
             f"count(*) FILTER (WHERE {c} IS NULL) AS failures, 'error' AS severity FROM {table}"
             for c in not_null]
    parts.append(f"SELECT '{table}', 'unique', 'PassengerId', (SELECT count(*) FROM "
                 f"(SELECT PassengerId FROM {table} WHERE PassengerId IS NOT NULL GROUP BY 1 "
                 f"HAVING count(*) > 1)), 'error'")
    for c, values, sev in accepted:
        parts.append(f"SELECT '{table}', 'accepted_values', '{c}', count(DISTINCT CAST({c} AS "
                     f"VARCHAR)) FILTER (WHERE CAST({c} AS VARCHAR) NOT IN ({values})), '{sev}' "
                     f"FROM {table}")
    return "\nUNION ALL\n".join(parts)


_COMMON = ["PassengerId", "Pclass", "Name", "Sex", "SibSp", "Parch", "Ticket"]
_ACCEPTED = [("Pclass", "'1', '2', '3'", "error"), ("Sex", "'male', 'female'", "error"),
             ("Embarked", "'C', 'Q', 'S'", "warn")]

STAGING_CHECKS_SQL = f"""
WITH c AS (
{_check_sql("passenger_train", [*_COMMON, "Survived"], [*_ACCEPTED, ("Survived", "'0', '1'", "error")])}
UNION ALL
{_check_sql("passenger_test", _COMMON, _ACCEPTED)}
)
SELECT table_name, "check", "column", failures, severity,
       CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END
         AS status
FROM c
"""

# A CSV round trip returns the training table unchanged.
CSV_ROUND_TRIP_SQL = """
SELECT PassengerId, Survived, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked
FROM passenger_train
"""
