"""Point-in-time customer snapshots: what was known of each customer at every month start.

A model trained on such snapshots learns from the past only, as it will have to
when it scores today's customers. Purchase lines are reduced once to one row per
user and month. A running window over a user's months then gives every snapshot,
so no line is read again for the next one, and a line on or after a snapshot's
date can change nothing in it but the label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurefold.operators.entity import distinct_size
from featurefold.plans.customer import KEY, identified_lines, purchase_log

WINDOWS = (30, 90)
HORIZON = 30
SHORTEST_MONTH = 28


def _months_reached(days: int) -> range:
    """How many month starts may lie within ``days`` of a day of the month before the first."""
    return range(1, 2 + (days - 1) // SHORTEST_MONTH)


def monthly_activity(lines: DataFrame, windows: Sequence[int] = WINDOWS,
                     horizon: int = HORIZON) -> DataFrame:
    """One row per user and month with lines: sums that later snapshots add up.

    ``txns_30d_2`` counts the lines that are in the 30 days before the second
    month start after them, and so on. ``returned_1`` says whether a line is
    within ``horizon`` days from the month start before, ``returned_0`` from its own.
    """
    day, price = F.col("date"), F.col("total_price")
    month = F.trunc(day, "month")
    recent = {}
    for n in windows:
        for k in _months_reached(n):
            inside = F.datediff(F.add_months(month, k), day) <= n
            recent[f"txns_{n}d_{k}"] = F.count_if(inside)
            recent[f"spent_{n}d_{k}"] = F.sum(F.when(inside, price).otherwise(0.0))
    back = {f"returned_{k - 1}": F.max((F.datediff(day, F.add_months(month, 1 - k)) < horizon)
                                       .cast("int")) for k in _months_reached(horizon)}
    sums = {"purchase_count": F.count("*"), "total_spent": F.sum(price),
            "refund_txn_count": F.count_if(price < 0), "visit_days": distinct_size(day),
            "first": F.min(day), "last": F.max(day),
            "_categories": F.collect_set("item_category_cd_1"), **recent, **back}
    return lines.groupBy(KEY, month.alias("month")).agg(*[c.alias(n) for n, c in sums.items()])


def with_new_categories(monthly: DataFrame) -> DataFrame:
    """Replaces the month's categories by the number of those that the user had not bought before."""
    first = (monthly.select(KEY, "month", F.explode("_categories").alias("category"))
             .groupBy(KEY, "category").agg(F.min("month").alias("month"))
             .groupBy(KEY, "month").agg(F.count("*").alias("unique_cat1")))
    return monthly.drop("_categories").join(first, [KEY, "month"], "left")


def monthly_snapshots(lines: DataFrame, windows: Sequence[int] = WINDOWS,
                      horizon: int = HORIZON) -> DataFrame:
    """One row per month start and user with a line before it.

    ``lines`` needs user_id, a DATE, total_price and item_category_cd_1. The
    latest snapshot is the last month start whose ``horizon`` days are all in the
    log. ``returned`` is 1 if the user has a line within them.
    """
    end = lines.agg(F.date_sub(F.max("date"), horizon - 1).alias("_end"))
    monthly = with_new_categories(monthly_activity(lines, windows, horizon))
    step = F.expr("INTERVAL 1 MONTH")
    counts = [c for c in monthly.columns if c not in (KEY, "month", "first", "last")]
    in_order = Window.partitionBy(KEY).orderBy("month")
    # Each row also stands for the months up to the user's next one, without lines in them.
    until = F.coalesce(F.lead("month").over(in_order) - step, F.greatest(
        "month", F.trunc("_end", "month") + step)).cast("date")
    dense = (monthly.crossJoin(F.broadcast(end)).withColumn("_until", until).select(
        "*", F.posexplode(F.sequence("month", "_until", step)).alias("_gap", "as_of"))
        .withColumns({c: F.when(F.col("_gap") == 0, F.coalesce(c, F.lit(0))).otherwise(0)
                      for c in counts}))
    by_month = Window.partitionBy(KEY).orderBy("as_of")
    before = by_month.rowsBetween(Window.unboundedPreceding, -1)

    def added(name: str, steps: range) -> Column:
        parts = [F.coalesce(F.lag(f"{name}_{k}", k).over(by_month), F.lit(0)) for k in steps]
        return sum(parts[1:], parts[0])

    last = F.max("last").over(before)
    snapshots = dense.select(
        "as_of", KEY, *[F.sum(c).over(before).alias(c) for c in (
            "purchase_count", "total_spent", "refund_txn_count", "visit_days", "unique_cat1")],
        F.datediff("as_of", last).alias("recency"),
        F.datediff(last, F.min("first").over(before)).alias("purchase_span"),
        *[added(f"{name}_{n}d", _months_reached(n)).alias(f"{name}_{n}d")
          for name in ("txns", "spent") for n in windows],
        F.greatest(F.lit(0), *[F.lead(f"returned_{k - 1}", k - 1).over(by_month)
                               for k in _months_reached(horizon)]).alias("returned"), "_end")
    return snapshots.where("purchase_count > 0 AND as_of <= _end").drop("_end")


def customer_monthly_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's history at every month start, and whether they came back within 30 days."""
    return monthly_snapshots(identified_lines(purchase_log(spark, data_dir)))
