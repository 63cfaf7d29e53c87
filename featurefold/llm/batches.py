"""Columns computed in Python from texts, beside columns that stay as they are."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

TYPES = {"double": pa.float64(), "string": pa.string()}


def add_from_text(docs: DataFrame, compute: Callable[[list], Sequence], **added: str) -> DataFrame:
    """Adds the columns that ``compute`` returns for the texts of a batch.

    ``added`` names them with their types; existing columns of these names are
    replaced. All others pass through in Arrow, so that no number beside a NULL
    turns into a float.
    """
    kept = docs.drop(*added)

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [pa.array(values, TYPES[kind]) for values, kind in zip(
                compute(batch["text"].to_pylist()), added.values())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *made],
                                             [*batch.schema.names, *added])

    schema = StructType([*kept.schema, *StructType.fromDDL(
        ", ".join(f"`{name}` {kind}" for name, kind in added.items()))])
    return kept.mapInArrow(extend, schema)
