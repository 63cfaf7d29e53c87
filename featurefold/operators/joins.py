"""Lookups and enrichment joins.

Spark chooses how to join: it broadcasts a side whose estimated size allows it,
and adaptive execution may still do so at run time from measured sizes. Only
a calendar, with one row per day, is always broadcast. Sides that are stored
already can be counted at little cost; ``sized_broadcast`` does so.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurefold.operators.timeseries import forward_fill

# Largest side, in rows, that is broadcast without a shuffle.
MAX_BROADCAST_ROWS = 2_000_000


def sized_broadcast(side: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``side`` if it has at most ``max_rows`` rows, else return it unchanged."""
    if side.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(side)
    return side


def enrich_dimension(fact: DataFrame, dim: DataFrame, key: Sequence[str] | str,
                     cols: Sequence[str] | Mapping[str, str] | None = None) -> DataFrame:
    """Many-to-one left lookup of dimension attributes; unknown keys give NULLs.

    ``dim`` must be unique on ``key``. ``cols`` lists the attributes to take, or
    maps attribute name to output name.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if cols is None:
        cols = [c for c in dim.columns if c not in keys]
    renames = dict(cols) if isinstance(cols, Mapping) else {c: c for c in cols}
    side = dim.select(*keys, *[F.col(a).alias(b) for a, b in renames.items()])
    return fact.join(side, keys, "left")


def join_with_default(fact: DataFrame, side: DataFrame, keys: Sequence[str],
                      values: Mapping[str, object], reduce: str = "max") -> DataFrame:
    """Left join of side values reduced to one row per key; no match gives the default.

    ``values`` maps each side column to its default. The side is reduced per key
    first (``max`` by default) so the fact keeps its row count even when the
    side repeats keys.
    """
    agg = getattr(F, reduce)
    side = side.groupBy(*keys).agg(*[agg(c).alias(c) for c in values])
    out = fact.join(side, list(keys), "left")
    return out.withColumns({c: F.coalesce(F.col(c), F.lit(d).cast(side.schema[c].dataType))
                            for c, d in values.items()})


def fill_series_calendar(series: DataFrame, date_col: str, value_col: str,
                         dates: DataFrame | None = None, out: str | None = None) -> DataFrame:
    """Forward-fill a daily side series over its own dates and any extra dates.

    The result has one row per distinct date; the value is that of the latest
    series date on or before it with a non-NULL value. The calendar is bounded
    by the number of days, so the unpartitioned window is cheap.
    """
    out = out or value_col
    cal = series.select(date_col, value_col)
    if dates is not None:
        extra = dates.select(date_col).distinct().join(
            series.select(date_col), date_col, "left_anti")
        cal = cal.unionByName(extra.withColumn(value_col, F.lit(None).cast("double")))
    filled = forward_fill(cal, [], date_col, value_col, out)
    return filled.select(date_col, out)


def join_filled_series(fact: DataFrame, series: DataFrame, date_col: str, value_col: str,
                       out: str, default: float | None = 0.0, fill_gaps: bool = True) -> DataFrame:
    """Attach a forward-filled side series on the exact date, defaulting to ``default``.

    ``fill_gaps`` fills across every fact date; without it only the series' own
    dates are filled, so dates absent from the series get the default.
    """
    filled = fill_series_calendar(series, date_col, value_col,
                                  fact if fill_gaps else None, out)
    joined = fact.join(F.broadcast(filled), date_col, "left")
    if default is None:
        return joined
    return joined.withColumn(out, F.coalesce(F.col(out), F.lit(default)))


def flag_membership(fact: DataFrame, events: DataFrame, key: Sequence[str] | str,
                    predicate: Column | None, out: str) -> DataFrame:
    """1 when the key occurs among the events that satisfy ``predicate``, else 0.

    The events are reduced to distinct keys before the join, so the fact keeps
    its row count however many events share a key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    ev = events.where(predicate) if predicate is not None else events
    marks = ev.select(*keys).distinct().withColumn(out, F.lit(1))
    return (fact.join(marks, keys, "left")
                .withColumn(out, F.coalesce(F.col(out), F.lit(0))))


def join_event_types(fact: DataFrame, events: DataFrame, key: Sequence[str] | str,
                     type_col: str, out: str = "event_type",
                     matched: str = "has_event") -> DataFrame:
    """One-to-many left join to the distinct (key, type) pairs, with a matched flag."""
    keys = [key] if isinstance(key, str) else list(key)
    pairs = events.select(*keys, F.col(type_col).alias(out)).distinct()
    return (fact.join(pairs, keys, "left")
                .withColumn(matched, F.when(F.col(out).isNotNull(), 1).otherwise(0)))


def attach_labels(features: DataFrame, labels: DataFrame, score_ids: DataFrame, key: str,
                  label_col: str, target: str = "target", tag_col: str = "dataset") -> DataFrame:
    """Labelled rows ('train') and scoring rows ('test', NULL target) of entities with features.

    Entities without feature rows drop out. Both kinds come from one join, so the
    features are computed once.
    """
    wanted = labels.select(key, F.col(label_col).cast("int").alias(target),
                           F.lit("train").alias(tag_col)).unionByName(
        score_ids.select(key).distinct().select(key, F.lit(None).cast("int").alias(target),
                                                F.lit("test").alias(tag_col)))
    return features.join(wanted, key)
