"""Reference SQL for the sales-panel jobs, written independently for DuckDB.

Each constant states what one job in ``featurefold.plans.panel`` returns, over
views named after the raw tables. Tests run both and compare the rows.
"""

STACKED_PANEL = """
    SELECT id, date, store_nbr, family, sales, onpromotion, 'train' AS dataset
    FROM store_family_days
    UNION ALL
    SELECT id, date, store_nbr, family, CAST(NULL AS DOUBLE), onpromotion, 'test'
    FROM forecast_requests
"""

LAG_FEATURES_SQL = f"""
WITH p AS ({STACKED_PANEL})
SELECT id,
  lag(sales, 7) OVER w AS lag_7, lag(sales, 14) OVER w AS lag_14,
  lag(sales, 21) OVER w AS lag_21, lag(sales, 28) OVER w AS lag_28
FROM p WINDOW w AS (PARTITION BY store_nbr, family ORDER BY date)
"""

ROLLING_STATS_SQL = """
SELECT id,
  avg(sales) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS mean_7,
  avg(sales) OVER (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS mean_14,
  avg(sales) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS mean_28,
  stddev_samp(sales) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS std_28
FROM store_family_days WINDOW w AS (PARTITION BY store_nbr, family ORDER BY date)
"""

TIME_HOLDOUT_SQL = """
SELECT id, CASE WHEN date >= (SELECT max(date) FROM store_family_days) - INTERVAL 30 DAY
                THEN 'valid' ELSE 'train' END AS role
FROM store_family_days
"""

ROLLING_ORIGIN_FOLDS_SQL = """
WITH f(fold, s, e) AS (VALUES (1, DATE '2021-06-16', DATE '2021-06-30'),
  (2, DATE '2021-07-01', DATE '2021-07-15'), (3, DATE '2021-07-16', DATE '2021-07-31'),
  (4, DATE '2021-08-01', DATE '2021-08-15'))
SELECT id, fold, CASE WHEN date < s THEN 'train' ELSE 'valid' END AS role
FROM store_family_days JOIN f ON date <= e
"""

SPLIT_BY_CUTOFF_SQL = f"""
WITH p AS ({STACKED_PANEL})
SELECT id, date, CASE WHEN date <= (SELECT max(date) FROM store_family_days)
                      THEN 'train' ELSE 'test' END AS part
FROM p
"""

OIL_FORWARD_FILL_SQL = """
WITH d AS (SELECT date FROM oil_prices UNION SELECT date FROM store_family_days
           UNION SELECT date FROM forecast_requests)
SELECT d.date, (SELECT o.dcoilwtico FROM oil_prices o
                WHERE o.date <= d.date AND o.dcoilwtico IS NOT NULL
                ORDER BY o.date DESC LIMIT 1) AS oil_price
FROM d
"""

HOLIDAY_FLAG_SQL = """
SELECT id, CASE WHEN EXISTS (SELECT 1 FROM holiday_events h
                             WHERE h.date = t.date AND h.locale = 'National')
                THEN 1 ELSE 0 END AS is_holiday
FROM store_family_days t
"""

HOLIDAY_EVENT_TYPES_SQL = """
WITH sd AS (SELECT date, store_nbr, sum(sales) AS sales FROM store_family_days
            GROUP BY date, store_nbr),
     ev AS (SELECT DISTINCT date, type FROM holiday_events)
SELECT sd.date, sd.store_nbr, sd.sales, ev.type AS event_type,
       CASE WHEN ev.type IS NULL THEN 0 ELSE 1 END AS has_event
FROM sd LEFT JOIN ev ON sd.date = ev.date
"""

TRAFFIC_JOIN_DEFAULT_SQL = """
SELECT t.id, coalesce((SELECT max(s.transactions) FROM store_traffic s
                       WHERE s.date = t.date AND s.store_nbr = t.store_nbr), 0) AS transactions
FROM store_family_days t
"""

STORE_ENRICHMENT_SQL = """
SELECT t.id, s.city, s.state, s.type AS store_type, s.cluster
FROM store_family_days t LEFT JOIN shops s ON t.store_nbr = s.store_nbr
"""

FAMILY_ENCODE_SORTED_SQL = """
WITH fam AS (SELECT family, dense_rank() OVER (ORDER BY family) - 1 AS code
             FROM (SELECT DISTINCT family FROM store_family_days)),
     typ AS (SELECT type, dense_rank() OVER (ORDER BY type) - 1 AS code
             FROM (SELECT DISTINCT type FROM shops WHERE type IS NOT NULL)),
     rows AS (SELECT id, store_nbr, family FROM store_family_days
              UNION ALL SELECT id, store_nbr, family FROM forecast_requests)
SELECT r.id, fam.code AS family_code,
       (SELECT typ.code FROM shops s JOIN typ ON s.type = typ.type
        WHERE s.store_nbr = r.store_nbr) AS store_type_code
FROM rows r LEFT JOIN fam ON r.family = fam.family
"""

CALENDAR_FEATURES_SQL = """
WITH d AS (SELECT date FROM store_family_days UNION SELECT date FROM forecast_requests)
SELECT date, year(date) AS year, month(date) AS month, day(date) AS day,
  dayofweek(date) AS weekday_sun0, isodow(date) - 1 AS weekday_mon0,
  weekofyear(date) AS iso_week, quarter(date) AS quarter, dayname(date) AS day_name,
  CASE WHEN dayofweek(date) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
  CASE WHEN day(date) <= 7 THEN 1 ELSE 0 END AS is_month_start,
  CASE WHEN day(date) >= 23 THEN 1 ELSE 0 END AS is_month_end,
  CASE WHEN day(date) IN (15, 30, 31) THEN 1 ELSE 0 END AS is_payday,
  day(last_day(date)) AS days_in_month
FROM d
"""

STAGING_CHECKS_SQL = """
WITH c AS (
  SELECT 'store_family_days' AS table_name, 'not_null' AS "check", 'id' AS "column",
         count(*) FILTER (WHERE id IS NULL) AS failures FROM store_family_days
  UNION ALL SELECT 'store_family_days', 'not_null', 'date', count(*) FILTER (WHERE date IS NULL) FROM store_family_days
  UNION ALL SELECT 'store_family_days', 'not_null', 'store_nbr', count(*) FILTER (WHERE store_nbr IS NULL) FROM store_family_days
  UNION ALL SELECT 'store_family_days', 'not_null', 'family', count(*) FILTER (WHERE family IS NULL) FROM store_family_days
  UNION ALL SELECT 'store_family_days', 'not_null', 'sales', count(*) FILTER (WHERE sales IS NULL) FROM store_family_days
  UNION ALL SELECT 'store_family_days', 'not_null', 'onpromotion', count(*) FILTER (WHERE onpromotion IS NULL) FROM store_family_days
  UNION ALL SELECT 'store_family_days', 'unique', 'id', (SELECT count(*) FROM (SELECT id FROM store_family_days WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
  UNION ALL SELECT 'forecast_requests', 'not_null', 'id', count(*) FILTER (WHERE id IS NULL) FROM forecast_requests
  UNION ALL SELECT 'forecast_requests', 'not_null', 'date', count(*) FILTER (WHERE date IS NULL) FROM forecast_requests
  UNION ALL SELECT 'forecast_requests', 'not_null', 'store_nbr', count(*) FILTER (WHERE store_nbr IS NULL) FROM forecast_requests
  UNION ALL SELECT 'forecast_requests', 'not_null', 'family', count(*) FILTER (WHERE family IS NULL) FROM forecast_requests
  UNION ALL SELECT 'forecast_requests', 'not_null', 'onpromotion', count(*) FILTER (WHERE onpromotion IS NULL) FROM forecast_requests
  UNION ALL SELECT 'forecast_requests', 'unique', 'id', (SELECT count(*) FROM (SELECT id FROM forecast_requests WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
  UNION ALL SELECT 'shops', 'not_null', 'store_nbr', count(*) FILTER (WHERE store_nbr IS NULL) FROM shops
  UNION ALL SELECT 'shops', 'not_null', 'city', count(*) FILTER (WHERE city IS NULL) FROM shops
  UNION ALL SELECT 'shops', 'not_null', 'state', count(*) FILTER (WHERE state IS NULL) FROM shops
  UNION ALL SELECT 'shops', 'not_null', 'type', count(*) FILTER (WHERE type IS NULL) FROM shops
  UNION ALL SELECT 'shops', 'not_null', 'cluster', count(*) FILTER (WHERE cluster IS NULL) FROM shops
  UNION ALL SELECT 'shops', 'unique', 'store_nbr', (SELECT count(*) FROM (SELECT store_nbr FROM shops WHERE store_nbr IS NOT NULL GROUP BY store_nbr HAVING count(*) > 1))
  UNION ALL SELECT 'shops', 'accepted_values', 'type', (SELECT count(DISTINCT type) FROM shops WHERE type NOT IN ('A', 'B', 'C', 'D', 'E'))
  UNION ALL SELECT 'oil_prices', 'not_null', 'date', count(*) FILTER (WHERE date IS NULL) FROM oil_prices
  UNION ALL SELECT 'oil_prices', 'unique', 'date', (SELECT count(*) FROM (SELECT date FROM oil_prices WHERE date IS NOT NULL GROUP BY date HAVING count(*) > 1))
  UNION ALL SELECT 'holiday_events', 'not_null', 'date', count(*) FILTER (WHERE date IS NULL) FROM holiday_events
  UNION ALL SELECT 'holiday_events', 'not_null', 'type', count(*) FILTER (WHERE type IS NULL) FROM holiday_events
  UNION ALL SELECT 'holiday_events', 'not_null', 'locale', count(*) FILTER (WHERE locale IS NULL) FROM holiday_events
  UNION ALL SELECT 'holiday_events', 'not_null', 'locale_name', count(*) FILTER (WHERE locale_name IS NULL) FROM holiday_events
  UNION ALL SELECT 'holiday_events', 'not_null', 'transferred', count(*) FILTER (WHERE transferred IS NULL) FROM holiday_events
  UNION ALL SELECT 'holiday_events', 'accepted_values', 'locale', (SELECT count(DISTINCT locale) FROM holiday_events WHERE locale NOT IN ('National', 'Regional', 'Local'))
  UNION ALL SELECT 'store_traffic', 'not_null', 'date', count(*) FILTER (WHERE date IS NULL) FROM store_traffic
  UNION ALL SELECT 'store_traffic', 'not_null', 'store_nbr', count(*) FILTER (WHERE store_nbr IS NULL) FROM store_traffic
  UNION ALL SELECT 'store_traffic', 'not_null', 'transactions', count(*) FILTER (WHERE transactions IS NULL) FROM store_traffic
)
SELECT table_name, "check", "column", failures, 'error' AS severity,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM c
"""

SALES_TRAFFIC_CORRELATION_SQL = """
WITH sd AS (SELECT date, store_nbr, sum(sales) AS s FROM store_family_days GROUP BY 1, 2),
     tr AS (SELECT date, store_nbr, sum(transactions) AS t
            FROM (SELECT DISTINCT * FROM store_traffic) GROUP BY 1, 2),
     a AS (SELECT s, t FROM sd JOIN tr USING (date, store_nbr)),
     dd AS (SELECT date, sum(sales) AS s FROM store_family_days GROUP BY 1),
     b AS (SELECT s, dcoilwtico AS o FROM dd JOIN oil_prices USING (date)
           WHERE dcoilwtico IS NOT NULL)
SELECT 'transactions' AS pair, count(*) AS n,
       covar_samp(s, t) / nullif(stddev_samp(s) * stddev_samp(t), 0) AS r FROM a
UNION ALL
SELECT 'oil', count(*), covar_samp(s, o) / nullif(stddev_samp(s) * stddev_samp(o), 0) FROM b
"""

JOINT_HISTOGRAM_SQL = """
WITH sd AS (SELECT date, store_nbr, sum(sales) AS x FROM store_family_days GROUP BY 1, 2),
     tr AS (SELECT date, store_nbr, sum(transactions) AS y
            FROM (SELECT DISTINCT * FROM store_traffic) GROUP BY 1, 2),
     a AS (SELECT x, y FROM sd JOIN tr USING (date, store_nbr)),
     m AS (SELECT min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1 FROM a),
     b AS (SELECT
       CASE WHEN x1 = x0 THEN 1 ELSE least(20, 1 + floor((x - x0) / ((x1 - x0) / 20.0))) END AS x_bin,
       CASE WHEN y1 = y0 THEN 1 ELSE least(20, 1 + floor((y - y0) / ((y1 - y0) / 20.0))) END AS y_bin
       FROM a, m)
SELECT CAST(x_bin AS INTEGER) AS x_bin, CAST(y_bin AS INTEGER) AS y_bin, count(*) AS n
FROM b GROUP BY 1, 2
"""

SALES_RESAMPLE_SQL = """
SELECT 'day' AS grain, date AS period, count(*) AS rows, sum(sales) AS total, avg(sales) AS mean
FROM store_family_days GROUP BY date
UNION ALL
SELECT 'month', CAST(date_trunc('month', date) AS DATE), count(*), sum(sales), avg(sales)
FROM store_family_days GROUP BY 2
"""

SEASONAL_PROFILE_SQL = """
WITH d AS (SELECT date, sum(sales) AS s FROM store_family_days GROUP BY date)
SELECT 'weekday' AS part, isodow(date) - 1 AS value, avg(s) AS mean FROM d GROUP BY 2
UNION ALL
SELECT 'month', month(date), avg(s) FROM d GROUP BY 2
"""

UPLIFT_SQL = """
WITH h AS (SELECT DISTINCT date FROM holiday_events WHERE locale = 'National'),
     t AS (SELECT s.sales, s.onpromotion > 0 AS promo, h.date IS NOT NULL AS hol
           FROM store_family_days s LEFT JOIN h ON s.date = h.date),
     a AS (SELECT 'promotion' AS flag, avg(sales) FILTER (WHERE promo) AS mw,
                  avg(sales) FILTER (WHERE NOT promo) AS mo FROM t
           UNION ALL
           SELECT 'holiday', avg(sales) FILTER (WHERE hol), avg(sales) FILTER (WHERE NOT hol) FROM t)
SELECT flag, mw AS mean_with, mo AS mean_without,
       (mw / nullif(mo, 0) - 1) * 100 AS uplift_pct
FROM a
"""

ZERO_RATE_SQL = """
SELECT CAST(NULL AS VARCHAR) AS family, count(*) AS rows,
       count(*) FILTER (WHERE sales = 0) AS zeros,
       100.0 * count(*) FILTER (WHERE sales = 0) / count(*) AS zero_pct,
       avg(sales) FILTER (WHERE sales > 0) AS positive_mean
FROM store_family_days
UNION ALL
SELECT family, count(*), count(*) FILTER (WHERE sales = 0),
       100.0 * count(*) FILTER (WHERE sales = 0) / count(*),
       avg(sales) FILTER (WHERE sales > 0)
FROM store_family_days GROUP BY family
"""

TOP_BOTTOM_STORES_SQL = """
WITH st AS (SELECT store_nbr, sum(sales) AS total FROM store_family_days GROUP BY 1),
     fa AS (SELECT family, sum(sales) AS total FROM store_family_days GROUP BY 1),
     r AS (
       SELECT 'top_stores' AS list, row_number() OVER (ORDER BY total DESC, store_nbr) AS rank,
              CAST(store_nbr AS VARCHAR) AS name, total FROM st
       UNION ALL
       SELECT 'bottom_stores', row_number() OVER (ORDER BY total ASC, store_nbr),
              CAST(store_nbr AS VARCHAR), total FROM st
       UNION ALL
       SELECT 'top_families', row_number() OVER (ORDER BY total DESC, family), family, total FROM fa)
SELECT list, rank, name, total FROM r WHERE rank <= 10
"""

DATE_COVERAGE_SQL = """
SELECT 'store_family_days' AS table_name, CAST(NULL AS BIGINT) AS store_nbr, min(date) AS first,
       max(date) AS last, count(DISTINCT date) AS days, max(date) - min(date) AS span_days
FROM store_family_days
UNION ALL
SELECT 'store_traffic', NULL, min(date), max(date), count(DISTINCT date), max(date) - min(date)
FROM store_traffic
UNION ALL
SELECT 'oil_prices', NULL, min(date), max(date), count(DISTINCT date), max(date) - min(date)
FROM oil_prices
UNION ALL
SELECT 'store_traffic', store_nbr, min(date), max(date), count(DISTINCT date),
       max(date) - min(date)
FROM store_traffic GROUP BY store_nbr
"""

FORMULA_FORECASTS = """
SELECT *, coalesce(lag(sales, 7) OVER w, 0) AS lag7, coalesce(lag(sales, 14) OVER w, 0) AS lag14,
       coalesce(avg(sales) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), 0) AS mean7
FROM store_family_days WINDOW w AS (PARTITION BY store_nbr, family ORDER BY date)
"""

FOLD_PERIODS = """
(VALUES (1, DATE '2021-06-16', DATE '2021-06-30'), (2, DATE '2021-07-01', DATE '2021-07-15'),
        (3, DATE '2021-07-16', DATE '2021-07-31'), (4, DATE '2021-08-01', DATE '2021-08-15'))
"""

LAG7_BACKTEST_RMSLE_SQL = f"""
WITH fc AS ({FORMULA_FORECASTS}),
     f(fold, s, e) AS {FOLD_PERIODS},
     per AS (SELECT fold, count(*) AS rows,
                    sqrt(avg(pow(ln(1 + greatest(lag7, 0)) - ln(1 + sales), 2))) AS rmsle
             FROM fc JOIN f ON fc.date BETWEEN f.s AND f.e GROUP BY fold)
SELECT fold, rows, rmsle, CAST(NULL AS DOUBLE) AS std_pop, CAST(NULL AS DOUBLE) AS last FROM per
UNION ALL
SELECT NULL, NULL, avg(rmsle), stddev_pop(rmsle), max(rmsle) FILTER (WHERE fold = 4) FROM per
"""

REGRESSION_LOSSES_SQL = f"""
WITH fc AS ({FORMULA_FORECASTS})
SELECT CAST(NULL AS VARCHAR) AS family, count(*) AS rows, sqrt(avg(pow(mean7 - sales, 2))) AS rmse,
       sqrt(avg(pow(ln(1 + greatest(mean7, 0)) - ln(1 + sales), 2))) AS rmsle FROM fc
UNION ALL
SELECT family, count(*), sqrt(avg(pow(mean7 - sales, 2))),
       sqrt(avg(pow(ln(1 + greatest(mean7, 0)) - ln(1 + sales), 2))) FROM fc GROUP BY family
"""

BASELINE_DELTA_SQL = f"""
WITH fc AS ({FORMULA_FORECASTS}),
     f(fold, s, e) AS {FOLD_PERIODS},
     v AS (SELECT fold, sales, lag7, lag14, mean7 FROM fc JOIN f ON fc.date BETWEEN f.s AND f.e),
     long AS (SELECT fold, sales, 'lag7' AS name, lag7 AS p FROM v
              UNION ALL SELECT fold, sales, 'lag14', lag14 FROM v
              UNION ALL SELECT fold, sales, 'mean7', mean7 FROM v),
     per AS (SELECT name, fold, sqrt(avg(pow(ln(1 + greatest(p, 0)) - ln(1 + sales), 2))) AS r
             FROM long GROUP BY name, fold),
     s AS (SELECT name, avg(r) AS mean, stddev_pop(r) AS std_pop,
                  max(r) FILTER (WHERE fold = 4) AS last FROM per GROUP BY name),
     b AS (SELECT mean AS bm, last AS bl FROM s WHERE name = 'lag7')
SELECT name, mean, std_pop, last, mean - bm AS delta_mean, 100 * (mean - bm) / bm AS delta_pct,
       last - bl AS delta_last,
       CASE WHEN mean - bm < 0 THEN 'better' WHEN mean - bm > 0 THEN 'worse' ELSE 'same' END
         AS verdict
FROM s, b
"""

PREDICTION_SUMMARY_SQL = f"""
WITH fc AS ({FORMULA_FORECASTS}),
     d AS (SELECT DISTINCT date FROM store_family_days ORDER BY date DESC LIMIT 16),
     p AS (SELECT greatest(lag7, 0) AS p FROM fc WHERE date IN (SELECT date FROM d))
SELECT count(*) AS rows, avg(p) AS mean, quantile_cont(p, 0.5) AS median, min(p) AS min,
       max(p) AS max, avg(CASE WHEN p = 0 THEN 1.0 ELSE 0.0 END) AS zero_share,
       avg(CASE WHEN p > 0 THEN 1.0 ELSE 0.0 END) AS positive_share
FROM p
"""

BASELINE_FEATURES_SQL = f"""
WITH p AS ({STACKED_PANEL}),
     codes AS (SELECT family, row_number() OVER (ORDER BY fs) - 1 AS code
               FROM (SELECT family, min((store_nbr, family, date)) AS fs
                     FROM store_family_days GROUP BY family)),
     cut AS (SELECT max(date) AS m FROM store_family_days)
SELECT id, CASE WHEN date <= m THEN 'train' ELSE 'test' END AS dataset, sales, store_nbr,
       codes.code AS family_code, onpromotion, year(date) AS year, month(date) AS month,
       isodow(date) - 1 AS day_of_week, day(date) AS day_of_month,
       weekofyear(date) AS week_of_year,
       coalesce(lag(sales, 7) OVER w, 0) AS sales_lag_7,
       coalesce(lag(sales, 14) OVER w, 0) AS sales_lag_14
FROM p LEFT JOIN codes USING (family), cut
WINDOW w AS (PARTITION BY store_nbr, p.family ORDER BY date)
"""

FEATURE_MART_SQL = f"""
WITH p AS ({STACKED_PANEL}),
     fam AS (SELECT family, dense_rank() OVER (ORDER BY family) - 1 AS fcode
             FROM (SELECT DISTINCT family FROM p)),
     typ AS (SELECT type, dense_rank() OVER (ORDER BY type) - 1 AS tcode
             FROM (SELECT DISTINCT type FROM shops)),
     st AS (SELECT store_nbr, cluster, tcode FROM shops JOIN typ USING (type)),
     hol AS (SELECT DISTINCT date FROM holiday_events WHERE locale = 'National'),
     tr AS (SELECT date, store_nbr, max(transactions) AS t FROM store_traffic GROUP BY 1, 2)
SELECT p.id, p.dataset, p.sales, p.store_nbr, fam.fcode AS family_encoded,
  st.cluster, st.tcode AS store_type_encoded, p.onpromotion,
  year(p.date) AS year, month(p.date) AS month, day(p.date) AS day_of_month,
  dayofweek(p.date) AS day_of_week, weekofyear(p.date) AS week_of_year,
  quarter(p.date) AS quarter,
  CASE WHEN dayofweek(p.date) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
  CASE WHEN day(p.date) <= 7 THEN 1 ELSE 0 END AS is_month_start,
  CASE WHEN day(p.date) >= 23 THEN 1 ELSE 0 END AS is_month_end,
  CASE WHEN day(p.date) IN (15, 30, 31) THEN 1 ELSE 0 END AS is_payday,
  coalesce((SELECT o.dcoilwtico FROM oil_prices o WHERE o.date <= p.date
            AND o.dcoilwtico IS NOT NULL ORDER BY o.date DESC LIMIT 1), 0) AS oil_price,
  CASE WHEN hol.date IS NULL THEN 0 ELSE 1 END AS is_holiday,
  coalesce(tr.t, 0) AS transactions,
  coalesce(lag(p.sales, 7) OVER w, 0) AS sales_lag_7,
  coalesce(lag(p.sales, 14) OVER w, 0) AS sales_lag_14,
  coalesce(lag(p.sales, 21) OVER w, 0) AS sales_lag_21,
  coalesce(lag(p.sales, 28) OVER w, 0) AS sales_lag_28,
  coalesce(avg(p.sales) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), 0)
    AS sales_rolling_mean_7,
  coalesce(avg(p.sales) OVER (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING), 0)
    AS sales_rolling_mean_14,
  coalesce(avg(p.sales) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING), 0)
    AS sales_rolling_mean_28,
  coalesce(stddev_samp(p.sales) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING), 0)
    AS sales_rolling_std_28
FROM p LEFT JOIN fam USING (family) LEFT JOIN st USING (store_nbr)
  LEFT JOIN hol ON p.date = hol.date
  LEFT JOIN tr ON p.date = tr.date AND p.store_nbr = tr.store_nbr
WINDOW w AS (PARTITION BY p.store_nbr, p.family ORDER BY p.date)
"""

EXPORT_CSV_SQL = """
SELECT id, sales, store_nbr,
       (SELECT code FROM (SELECT family AS f, dense_rank() OVER (ORDER BY family) - 1 AS code
                          FROM (SELECT DISTINCT family FROM store_family_days
                                UNION SELECT DISTINCT family FROM forecast_requests))
        WHERE f = t.family) AS family_encoded,
       onpromotion,
       coalesce(lag(sales, 7) OVER (PARTITION BY store_nbr, family ORDER BY date), 0)
         AS sales_lag_7
FROM store_family_days t
"""
