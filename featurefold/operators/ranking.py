"""Global order statistics without a single-task window.

An unpartitioned window (``row_number() OVER (ORDER BY x)``) moves every row
into one task. Here the rows are range-partitioned on the grouping and
ordering keys instead, so a large group is spread over many partitions by its
value range. Each partition is sorted and numbered locally, partition sizes
are counted, and each partition's offset (the rows of its group in earlier
partitions) is joined back from that small count table. The resulting ranks
are exact wherever the range boundaries fall.

Exact quantiles, equal-sized bands and rank-based metrics build on it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurefold.operators.joins import sized_broadcast
from featurefold.session import cut_lineage

_PID = "_ff_pid"
_LOCAL = "_ff_local"


def _cols(items) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def ranked_with_sizes(df: DataFrame, order: Sequence, by: Sequence[str] = (),
                      out: str = "row_number", partitions: int | None = None
                      ) -> tuple[DataFrame, DataFrame]:
    """Number rows 1..n within each ``by`` group in ``order``; also return group sizes.

    Rows that tie on every ``order`` key get distinct but arbitrary numbers, so
    give a total order when the numbering must be reproducible. The second
    frame holds ``by`` and ``n``, one row per group.

    The range-partitioned, locally numbered rows are checkpointed to the
    shared folder once, so the partition counts and the final numbering read
    the same partitions (a recomputed range shuffle could draw other bounds)
    and later plans start from that table instead of the whole lineage.
    """
    by_cols = _cols(by)
    order_cols = _cols(order)
    ranged = (df.repartitionByRange(_partitions(df, partitions), *by_cols, *order_cols)
                .sortWithinPartitions(*by_cols, *order_cols))
    pid = F.spark_partition_id()
    tagged = cut_lineage(ranged.withColumns({
        _PID: pid,
        _LOCAL: F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33),
    }))
    counts = tagged.groupBy(*by, _PID).agg(F.count(F.lit(1)).alias("_ff_cnt"),
                                           F.min(_LOCAL).alias("_ff_first"))
    w = Window.partitionBy(*by).orderBy(_PID)
    offsets = counts.withColumn(
        "_ff_offset",
        F.coalesce(F.sum("_ff_cnt").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    offsets = offsets.select(*by, _PID, "_ff_offset", "_ff_first")
    # Without groups there is one offset row per partition, a proven bound.
    side = F.broadcast(offsets) if not by else sized_broadcast(offsets)
    ranked = (tagged.join(side, [*by, _PID], "inner")
                    .withColumn(out, (F.col("_ff_offset") + F.col(_LOCAL) - F.col("_ff_first") + 1)
                                .cast("bigint"))
                    .drop(_PID, _LOCAL, "_ff_offset", "_ff_first"))
    sizes = counts.groupBy(*by).agg(F.sum("_ff_cnt").cast("bigint").alias("n"))
    return ranked, sizes


def rank_spans(counts: DataFrame, value: str, weight: str, by: Sequence[str] = (),
               partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """The first and last rank of every distinct ``value`` that occurs ``weight`` times.

    ``counts`` holds one row per group and value, so a value that most rows
    share is one row here and never fills a task. Returns ``counts`` with
    ``_first`` and ``_last``, and per group and partition the number of ranks
    (``_ff_cnt``) and those before it (``_ff_offset``).
    """
    tagged = cut_lineage(counts.repartitionByRange(
        _partitions(counts, partitions), *_cols(by), value).withColumn(_PID, F.spark_partition_id()))
    before = Window.partitionBy(*by).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    parts = (tagged.groupBy(*by, _PID).agg(F.sum(weight).alias("_ff_cnt"))
             .withColumn("_ff_offset", F.coalesce(F.sum("_ff_cnt").over(before), F.lit(0))))
    within = Window.partitionBy(*by, _PID).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    last = F.col("_ff_offset") + F.sum(weight).over(within)
    spans = (tagged.join(parts.drop("_ff_cnt"), [*by, _PID]).withColumn("_last", last)
             .withColumn("_first", F.col("_last") - F.col(weight) + 1).drop("_ff_offset"))
    return spans, parts


def global_row_number(df: DataFrame, order: Sequence, by: Sequence[str] = (),
                      out: str = "row_number", partitions: int | None = None) -> DataFrame:
    """``row_number()`` over ``order`` within ``by`` groups, computed in parallel."""
    return ranked_with_sizes(df, order, by, out, partitions)[0]


def ntile_band(df: DataFrame, order: Sequence, n: int, by: Sequence[str] = (),
               out: str = "band", partitions: int | None = None) -> DataFrame:
    """``ntile(n)`` in ``order``: the first N mod n bands get one row more; bands start at 1.

    Equal values may fall into different bands; give a total order so the
    split is reproducible.
    """
    ranked, sizes = ranked_with_sizes(df, order, by, "_rank", partitions)
    r, total = F.col("_rank"), F.col("n")
    q, rem = F.floor(total / n), total % n
    big = rem * (q + 1)
    band = F.when(r <= big, F.floor((r - 1) / (q + 1)) + 1).otherwise(
        rem + F.floor((r - big - 1) / q) + 1)
    joined = ranked.join(sized_broadcast(sizes), list(by), "inner") if by else \
        ranked.crossJoin(F.broadcast(sizes))
    return joined.withColumn(out, band.cast("int")).drop("_rank", "n")


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (),
                    names: Sequence[str] | None = None, partitions: int | None = None
                    ) -> DataFrame:
    """Exact quantiles with linear interpolation between the two nearest ranks.

    For n non-NULL values in a group and probability p, h = (n - 1) p and the
    quantile is x[floor h] + (h - floor h)(x[ceil h] - x[floor h]) on the sorted
    values (0-based). Returns ``by`` columns, ``n`` and one column per
    probability. Groups without values, and groups with a NULL key, are
    absent (keys are matched by equality).
    """
    names = list(names) if names else [f"q{int(round(p * 100))}" for p in probs]
    clean = (df.select(*by, F.col(value).cast("double").alias("_v"))
               .where(F.col("_v").isNotNull() & ~F.isnan("_v")))
    counts = clean.groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_w"))
    spans, parts = rank_spans(counts, "_v", "_w", by, partitions)
    sizes = parts.groupBy(*by).agg(F.sum("_ff_cnt").cast("bigint").alias("n"))
    specs = F.array(*[F.struct(F.lit(i).alias("qi"), F.lit(float(p)).alias("p"))
                      for i, p in enumerate(probs)])
    h = (F.col("n") - 1) * F.col("spec.p")
    needs = (sizes.select(*by, "n", F.explode(specs).alias("spec"))
                  .select(*by, "n", F.col("spec.qi").alias("qi"),
                          (F.floor(h) + 1).cast("bigint").alias("lo"),
                          (F.ceil(h) + 1).cast("bigint").alias("hi"),
                          (h - F.floor(h)).alias("frac")))
    wanted = (needs.select(*by, F.col("lo").alias("_r"))
                   .unionByName(needs.select(*by, F.col("hi").alias("_r"))).distinct())
    r = F.col("_r")
    located = (wanted.join(parts, list(by)) if by else wanted.crossJoin(parts)).where(
        (r > F.col("_ff_offset")) & (r <= F.col("_ff_offset") + F.col("_ff_cnt"))
    ).select(*by, _PID, "_r")
    picked = (spans.join(located, [*by, _PID]).where(r.between(F.col("_first"), F.col("_last")))
              .select(*by, "_r", "_v"))
    lo = picked.withColumnsRenamed({"_r": "lo", "_v": "v_lo"})
    hi = picked.withColumnsRenamed({"_r": "hi", "_v": "v_hi"})
    q = (needs.join(lo, [*by, "lo"], "inner").join(hi, [*by, "hi"], "inner")
              .withColumn("q", F.col("v_lo") + F.col("frac") * (F.col("v_hi") - F.col("v_lo"))))
    result = q.groupBy(*by).agg(
        F.first("n").alias("n"),
        *[F.max(F.when(F.col("qi") == i, F.col("q"))).alias(nm) for i, nm in enumerate(names)])
    # One row per group: materialised so callers join a small table, not a lineage.
    return cut_lineage(result)
