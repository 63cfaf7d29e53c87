"""Per-entity aggregates of an event log: spend, diversity, recency, refunds,
trailing activity and profile attributes.

Every block is a list of aggregate columns over the same grouping, so a job
that needs several blocks computes them in one ``groupBy(key).agg(...)`` with
map-side partial aggregation; a heavy entity is combined inside each input
partition before the shuffle. Distinct counts of bounded code sets (dates,
category levels) use ``size(collect_set(...))``, which also combines map-side.
The unbounded product count is a separate two-level count (distinct
(entity, product) pairs, then pairs per entity) joined back on the entity key:
folding it into the main aggregate would make Spark key the partial
aggregation by (entity, product) and carry every set buffer per pair.

The log's date column must already be a DATE. ``as_of`` is a DATE column
available on every row (a broadcast one-row frame joined onto the log).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurefold.functions.columns import safe_ratio
from featurefold.functions.dates import to_yyyymmdd


def with_as_of(log: DataFrame, as_of: DataFrame) -> DataFrame:
    """Attach the one-row ``as_of`` frame to every log row."""
    return log.crossJoin(F.broadcast(as_of.select("as_of")))


def reference_date(log: DataFrame, date_col: str = "date") -> DataFrame:
    """One row: the latest date and the day after it (the as-of date)."""
    return log.agg(F.max(date_col).alias("max_date")).select(
        "max_date", F.date_add("max_date", 1).alias("as_of"))


class DistinctCount:
    """An exact distinct count of an unbounded column, computed apart from the other aggregates."""

    def __init__(self, col: str):
        self.col = col


def distinct_size(c: Column) -> Column:
    """Distinct non-NULL values of a bounded code column, combined map-side."""
    return F.size(F.collect_set(c)).cast("bigint")


def spend_aggs(price: str = "total_price", qty: str = "amount") -> dict[str, Column]:
    p, q = F.col(price), F.col(qty)
    return {
        "purchase_count": F.count(F.lit(1)),
        "total_spent": F.sum(p),
        "avg_spent": F.avg(p),
        "max_spent": F.max(p),
        "min_spent": F.min(p),
        "std_spent": F.stddev_samp(p),
        "total_items": F.sum(q),
        "avg_items": F.avg(q),
    }


def diversity_aggs(date_col: str = "date",
                   levels: Sequence[str] = ("item_category_cd_1", "item_category_cd_2",
                                            "item_category_cd_3"),
                   product: str | None = "jan_cd") -> dict[str, Column]:
    out = {"visit_days": distinct_size(F.col(date_col))}
    for i, c in enumerate(levels, start=1):
        out[f"unique_cat{i}"] = distinct_size(F.col(c))
    if product:
        out["unique_products"] = DistinctCount(product)
    return out


def recency_aggs(date_col: str = "date") -> dict[str, Column]:
    return {"_first": F.min(date_col), "_last": F.max(date_col), "_as_of": F.max("as_of")}


def refund_aggs(price: str = "total_price") -> dict[str, Column]:
    refund = F.col(price) < 0
    return {
        "refund_txn_count": F.count_if(refund),
        "refund_total_spent": F.sum(F.when(refund, F.col(price)).otherwise(0.0)),
    }


def _in_window(date_col: str, days: int) -> Column:
    d = F.col(date_col)
    return (d >= F.date_sub(F.col("as_of"), days)) & (d < F.col("as_of"))


def trailing_aggs(date_col: str = "date", price: str = "total_price",
                  windows: Sequence[int] = (30, 60, 90)) -> dict[str, Column]:
    out = {}
    for n in windows:
        out[f"txns_{n}d"] = F.count_if(_in_window(date_col, n))
    for n in windows:
        out[f"spent_{n}d"] = F.sum(F.when(_in_window(date_col, n), F.col(price)).otherwise(0.0))
    return out


def trailing_diversity_aggs(date_col: str = "date", col: str = "item_category_cd_1",
                            windows: Sequence[int] = (30, 90),
                            name: str = "unique_cat1") -> dict[str, Column]:
    return {f"{name}_{n}d": distinct_size(F.when(_in_window(date_col, n), F.col(col)))
            for n in windows}


PROFILE_COLUMNS = ("age_category", "sex", "user_stage", "membership_start_ym", "user_flag_ec",
                   "user_flag_1", "user_flag_2", "user_flag_3", "user_flag_4", "user_flag_5",
                   "user_flag_6")


def latest_profile_aggs(cols: Sequence[str] = PROFILE_COLUMNS,
                        date_col: str = "date") -> dict[str, Column]:
    """Value on the latest date where the attribute is non-NULL; ties go to the larger value."""
    return {c: F.max(F.when(F.col(c).isNotNull(),
                            F.struct(F.col(date_col).alias("d"), F.col(c).alias("v"))))["v"]
            for c in cols}


def first_profile_aggs(cols: Sequence[str] = PROFILE_COLUMNS, date_col: str = "date",
                       tie_break: Sequence[str] = ("jan_cd", "total_price", "amount")
                       ) -> dict[str, Column]:
    """Every attribute from the earliest line (by date, then ``tie_break``, NULLs first)."""
    first = F.min(F.struct(F.col(date_col).alias("_d"),
                           *[F.col(c).alias(f"_t{i}") for i, c in enumerate(tie_break)],
                           *[F.col(c) for c in cols]))
    return {"_firstline": first}


def expand_first_profile(df: DataFrame, cols: Sequence[str] = PROFILE_COLUMNS) -> DataFrame:
    return df.withColumns({c: F.col("_firstline")[c] for c in cols}).drop("_firstline")


def recency_columns(as_yyyymmdd: bool = False, as_bigint: bool = False) -> dict[str, Column]:
    """First and last date, recency and span (days) from the recency aggregates."""
    first, last = F.col("_first"), F.col("_last")
    days = "bigint" if as_bigint else "int"
    out = {
        "recency": F.datediff(F.col("_as_of"), last).cast(days),
        "purchase_span": F.datediff(last, first).cast(days),
    }
    if as_yyyymmdd:
        out = {"first_purchase_date": to_yyyymmdd(first),
               "last_purchase_date": to_yyyymmdd(last), **out}
    return out


def refund_ratio_columns() -> dict[str, Column]:
    return {
        "refund_txn_ratio": safe_ratio("refund_txn_count", "purchase_count"),
        "refund_amount_ratio": safe_ratio(F.abs(F.col("refund_total_spent")),
                                          F.abs(F.col("total_spent"))),
    }


def share_columns(windows: Sequence[int] = (30, 90)) -> dict[str, Column]:
    out = {}
    for n in windows:
        out[f"txn_share_{n}d"] = safe_ratio(f"txns_{n}d", "purchase_count")
    for n in windows:
        out[f"spent_share_{n}d"] = safe_ratio(f"spent_{n}d", "total_spent")
    return out


def visit_rate_columns(inclusive: bool) -> dict[str, Column]:
    """Spend and lines per visit day, and visit frequency over the purchase span.

    ``inclusive`` divides by span + 1; otherwise by span, with 0 for a zero span.
    """
    span = F.col("purchase_span")
    if inclusive:
        freq = safe_ratio("visit_days", span + 1)
    else:
        freq = F.when(span > 0, safe_ratio("visit_days", span)).otherwise(F.lit(0.0))
    return {
        "avg_spent_per_visit": safe_ratio("total_spent", "visit_days"),
        "avg_purchases_per_visit": safe_ratio("purchase_count", "visit_days"),
        "visit_frequency": freq,
    }


def diversity_change_columns(name: str = "unique_cat1") -> dict[str, Column]:
    return {
        "cat1_diversity_change_30_90": F.col(f"{name}_30d") - F.col(f"{name}_90d"),
        "cat1_recent_ratio": safe_ratio(f"{name}_30d", name),
    }


def aggregate_entities(log: DataFrame, key: str, blocks: Sequence[Mapping[str, Column]]
                       ) -> DataFrame:
    """One row per entity with every aggregate of every block, in one pass."""
    aggs = {}
    for b in blocks:
        aggs.update(b)
    plain = {n: c for n, c in aggs.items() if not isinstance(c, DistinctCount)}
    out = log.groupBy(key).agg(*[c.alias(n) for n, c in plain.items()])
    for name, spec in aggs.items():
        if isinstance(spec, DistinctCount):
            counts = (log.where(F.col(spec.col).isNotNull()).select(key, spec.col).distinct()
                         .groupBy(key).agg(F.count(F.lit(1)).alias(name)))
            out = (out.join(counts, key, "left")
                      .withColumn(name, F.coalesce(F.col(name), F.lit(0).cast("bigint"))))
    return out.select(key, *aggs)
