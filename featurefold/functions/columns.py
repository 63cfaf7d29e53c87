"""Scalar column helpers shared by the feature builders."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(a: Column | str, b: Column | str) -> Column:
    """Floating division that gives NULL for a zero or NULL divisor."""
    return F.try_divide(as_col(a).cast("double"), as_col(b).cast("double"))


def clip_lower(c: Column | str, bound: float = 0.0) -> Column:
    """Raise values below ``bound`` to ``bound``; NULL stays NULL."""
    c = as_col(c)
    return F.when(c < bound, F.lit(bound)).otherwise(c)


def flag(predicate: Column) -> Column:
    """A 0/1 indicator; a NULL predicate gives 0."""
    return F.when(predicate, 1).otherwise(0)


def extract_token(c: Column | str, pattern: str, group: int = 1) -> Column:
    """The regex group of the first match, or '' when nothing matches."""
    return F.regexp_extract(as_col(c), pattern, group)


def prefix_or_default(c: Column | str, n: int, default: str) -> Column:
    """The first ``n`` characters, or ``default`` for NULL."""
    return F.coalesce(F.substring(as_col(c), 1, n), F.lit(default))


def map_values(c: Column | str, mapping: Mapping, default=None) -> Column:
    """Look a value up in a literal map; values outside it give ``default``."""
    c = as_col(c)
    pairs = []
    for k, v in mapping.items():
        pairs.extend([F.lit(k), F.lit(v)])
    looked_up = F.try_element_at(F.create_map(*pairs), c)
    if default is None:
        return looked_up
    return F.coalesce(looked_up, F.lit(default))


def first_match(rules: Sequence[tuple[Column, object]], default=None) -> Column:
    """The value of the first rule whose condition holds, else ``default``."""
    expr = None
    for cond, value in rules:
        value = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    default = default if isinstance(default, Column) else F.lit(default)
    return expr.otherwise(default)


def bin_fixed(c: Column | str, edges: Sequence[float]) -> Column:
    """Right-closed bands: 0 for values <= edges[0], ..., len(edges) above the last edge.

    Open-ended at both ends; NULL stays NULL.
    """
    c = as_col(c)
    rules = [(c <= e, i) for i, e in enumerate(edges)]
    return F.when(c.isNull(), F.lit(None).cast("int")).otherwise(
        first_match(rules, len(edges))).cast("int")


def household_size(*count_cols: str) -> Column:
    """Sum of the companion counts plus one for the person."""
    total = F.lit(1)
    for name in count_cols:
        total = total + F.col(name)
    return total.cast("int")


def household_category(size: Column | str) -> Column:
    """0 for one person, 1 for two to four, 2 otherwise."""
    size = as_col(size)
    return first_match([(size == 1, 0), (size.between(2, 4), 1)], 2).cast("int")
