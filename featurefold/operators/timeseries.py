"""Row-based window features over panel series.

All windows share one specification, partitioned by the series key and ordered
by the time column, so Spark evaluates lags, means and spreads in a single
Window node after a single shuffle on the series key. A series of a daily
panel is bounded by its calendar, so no window partition grows with the
number of series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def series_window(keys: Sequence[str], order: Sequence[str] | str) -> WindowSpec:
    order = [order] if isinstance(order, str) else list(order)
    return Window.partitionBy(*keys).orderBy(*order)


def lag_columns(keys: Sequence[str], order, col: str, lags: Sequence[int],
                name: str = "{col}_lag_{n}") -> dict[str, Column]:
    """Value ``n`` rows earlier in the series, for each ``n`` in ``lags``."""
    w = series_window(keys, order)
    return {name.format(col=col, n=n): F.lag(col, n).over(w) for n in lags}


def rolling_mean_columns(keys: Sequence[str], order, col: str, sizes: Sequence[int],
                         name: str = "{col}_rolling_mean_{n}") -> dict[str, Column]:
    """Mean of the non-NULL values in the previous ``n`` rows, excluding the current row.

    Partial frames count; a frame without values gives NULL.
    """
    w = series_window(keys, order)
    return {name.format(col=col, n=n): F.avg(col).over(w.rowsBetween(-n, -1)) for n in sizes}


def rolling_std_columns(keys: Sequence[str], order, col: str, sizes: Sequence[int],
                        name: str = "{col}_rolling_std_{n}") -> dict[str, Column]:
    """Sample standard deviation of the previous ``n`` rows; NULL below two values."""
    w = series_window(keys, order)
    return {name.format(col=col, n=n): F.stddev_samp(col).over(w.rowsBetween(-n, -1))
            for n in sizes}


def forward_fill(df: DataFrame, keys: Sequence[str], order, col: str,
                 out: str | None = None) -> DataFrame:
    """Carry the last non-NULL value forward; leading NULLs stay NULL.

    With no ``keys`` the window spans the whole frame and runs in one task, so
    call it only on bounded inputs such as a calendar of distinct dates.
    """
    order = [order] if isinstance(order, str) else list(order)
    w = (Window.partitionBy(*keys) if keys else Window).orderBy(*order)
    w = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out or col, F.last(col, ignorenulls=True).over(w))
