"""Benchmark passages in a corpus, found with a distributed positional inverted index.

The documents are dealt into shards. The index keeps, for every shard, where
each of its words stands. A window of words of a benchmark item is looked up
from its rarest word on: the places of that word, shifted by its offset in the
window, are intersected with those of the next rarest, until all words agree.
With a slack, words may also stand a few places off.

Words are compared as they are, not by hashes. A word is a run of ASCII letters,
digits and non-ASCII characters; only A to Z are lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurefold.llm.storage import stored
from featurefold.llm.words import LETTERS_AND_DIGITS, chunks, numbered_words

WINDOW = 10
SHARD_BYTES = 6_000_000
BLOCK_BYTES = 1 << 20
CACHED_BLOCKS = 8
#: So many places are looked at in one go.
CANDIDATES = 1 << 20
#: Few, long rows: the writer must not wait for a hundred of them.
LONG_ROWS = {"parquet.block.size": 1 << 25, "parquet.block.size.row.check.min": 1,
             "parquet.page.size.row.check.min": 1}


def build_index(docs: DataFrame) -> DataFrame:
    """One row per shard: its documents, words, and the places of each word.

    ``ends`` has the number of words up to the end of each document. ``places``
    holds those of the first word, then of the second and so on, each as the
    distance from the number before; ``counts`` says how many belong to a word.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in chunks(batch["text"], SHARD_BYTES):
                numbers, ends, words = numbered_words(batch["text"][start:end], LETTERS_AND_DIGITS)
                places = np.argsort(numbers, kind="stable").astype(np.int32)
                yield pa.RecordBatch.from_pydict({name: pa.ListArray.from_arrays(
                    pa.array([0, len(values)], pa.int32()), values) for name, values in {
                        "doc_ids": batch["doc_id"][start:end],
                        "ends": pa.array(ends),
                        "words": words,
                        "counts": pa.array(np.bincount(numbers, minlength=len(words)), pa.int32()),
                        "places": pa.array(np.diff(places, prepend=np.int32(0)))}.items()})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        index, f"doc_ids array<{id_type}>, ends array<bigint>, words array<string>, "
        "counts array<int>, places array<int>")


def item_blocks(items: DataFrame) -> DataFrame:
    """(block, items): all benchmark items in blocks of about BLOCK_BYTES; one block at least."""
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).head()[0]
    blocks = 1 + size // BLOCK_BYTES
    dealt = (items.groupBy(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)).alias("block"))
             .agg(F.collect_list(F.struct("item_id", "text")).alias("items")))
    return items.sparkSession.range(blocks).withColumnRenamed("id", "block").join(
        dealt, "block", "left")


class Windows:
    """The windows of some items: every run of ``window`` words, or a shorter item as a whole."""

    def __init__(self, texts: pa.Array, window: int):
        self.numbers, ends, self.words = numbered_words(texts, LETTERS_AND_DIGITS)
        sizes = np.diff(ends, prepend=0)
        each = np.where(sizes > 0, np.maximum(sizes - window, 0) + 1, 0)
        self.item = np.repeat(np.arange(len(texts)), each)
        self.size = np.minimum(sizes, window)[self.item]
        first = np.arange(len(self.item)) - np.repeat(np.cumsum(each) - each, each)
        self.offsets = np.minimum(np.arange(window), self.size[:, None] - 1)
        self.slots = (ends - sizes)[self.item][:, None] + first[:, None] + self.offsets

    def find(self, ends: np.ndarray, words: pa.Array, counts: np.ndarray, places: np.ndarray,
             slack: int) -> Iterator[tuple[np.ndarray, ...]]:
        """(document, item, first word, end, exact) of the windows' matches in a shard."""
        total = len(places)
        of_word = pc.fill_null(pc.index_in(self.words, value_set=words), -1).to_numpy(
            zero_copy_only=False).astype(np.int64)
        terms = of_word[self.numbers][self.slots]
        listed = np.where(terms < 0, 0, counts[terms]) if len(counts) else np.zeros_like(terms)
        present = np.flatnonzero(listed.min(axis=1, initial=total) > 0)
        rarest = np.argsort(listed[present], axis=1, kind="stable")
        starts = np.cumsum(counts) - counts
        keys = np.repeat(np.arange(len(counts)), counts) * total + places  # ascending
        begins = np.append(0, ends[:-1])
        many = listed[present, rarest[:, 0]]
        parts = np.flatnonzero(np.diff(np.cumsum(many) // CANDIDATES)) + 1
        for part in np.split(np.arange(len(present)), parts):
            row = np.repeat(part, many[part])
            window, slot = present[row], rarest[row, 0]
            nth = np.arange(len(row)) - np.repeat(np.cumsum(many[part]) - many[part], many[part])
            place = places[starts[terms[window, slot]] + nth].astype(np.int64)
            doc = np.searchsorted(ends, place, "right")
            first = place - self.offsets[window, slot]
            exact = np.full(len(row), True)
            for k in range(1, rarest.shape[1]):
                slot = rarest[row, k]
                goal, base = first + self.offsets[window, slot], terms[window, slot] * total
                low = np.maximum(goal - slack, begins[doc])
                high = np.minimum(goal + slack, ends[doc] - 1)
                found = keys[np.minimum(np.searchsorted(keys, base + low), total - 1)]
                near = (found >= base + low) & (found <= base + high)
                if slack:
                    exact &= keys[np.minimum(np.searchsorted(keys, base + goal), total - 1)
                                  ] == base + goal
                row, window, doc, first, exact = (
                    x[near] for x in (row, window, doc, first, exact))
            end = np.minimum(first + self.size[window], ends[doc]) - begins[doc]
            yield doc, self.item[window], np.maximum(first - begins[doc], 0), end, exact


def _joined(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Matches of one item that overlap or touch, as one."""
    doc, item, first, end, exact = map(np.concatenate, zip(*parts))
    order = np.lexsort((first, exact, item, doc))
    doc, item, first, end, exact = (x[order] for x in (doc, item, first, end, exact))
    new = np.append(True, (doc[1:] != doc[:-1]) | (item[1:] != item[:-1])
                    | (exact[1:] != exact[:-1]) | (first[1:] > end[:-1]))[:len(doc)]
    opens = np.flatnonzero(new)
    closes = np.append(opens[1:], len(doc))[:len(opens)] - 1
    return doc[opens], item[opens], first[opens], end[closes], exact[opens]


def search_index(index: DataFrame, items: DataFrame, window: int = WINDOW, slack: int = 0
                 ) -> DataFrame:
    """(doc_id, n_words, found): a row per indexed document, with its passages of ``items``.

    ``found`` lists item_id, the first word and the end of each passage, and
    whether it is exact. With a ``slack``, a window also counts if each of its
    words stands at most so many places off. Every shard is searched for all
    items, block by block.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {}
        for batch in batches:
            for row in range(len(batch)):
                ids, ends, words, counts, places = (
                    batch[c][row].values
                    for c in ("doc_ids", "ends", "words", "counts", "places"))
                asked, block = batch["items"][row].values, batch["block"][row].as_py()
                if block not in known:
                    if len(known) == CACHED_BLOCKS:
                        known.clear()
                    known[block] = Windows(pa.array([], pa.string()) if asked is None else
                                           asked.field("text"), window)
                ends = ends.to_numpy()
                parts = list(known[block].find(ends, words, counts.to_numpy(),
                                               np.cumsum(places.to_numpy(), dtype=np.int32), slack))
                doc, item, first, end, exact = _joined(parts)
                item_ids = (pa.nulls(0, batch["items"].type.value_type["item_id"].type)
                            if asked is None else asked.field("item_id").take(pa.array(item)))
                passages = pa.StructArray.from_arrays(
                    [item_ids, pa.array(first), pa.array(end), pa.array(exact)],
                    ["item_id", "first", "end", "exact"])
                borders = np.searchsorted(doc, np.arange(len(ids) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.repeat(batch["shard"][row], len(ids)),
                    "place": pa.array(np.arange(len(ids), dtype=np.int32)),
                    "doc_id": ids, "n_words": pa.array(np.diff(ends, prepend=0)),
                    "found": pa.ListArray.from_arrays(pa.array(borders), passages)})

    doc_type = index.schema["doc_ids"].dataType.elementType.simpleString()
    item_type = items.schema["item_id"].dataType.simpleString()
    return (index.withColumn("shard", F.monotonically_increasing_id()).crossJoin(item_blocks(items))
            .mapInArrow(search, f"shard bigint, place int, doc_id {doc_type}, n_words bigint, found "
                        f"array<struct<item_id: {item_type}, first: bigint, end: bigint, "
                        "exact: boolean>>")
            .groupBy("shard", "place").agg(
                F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
                F.flatten(F.collect_list("found")).alias("found")).drop("shard", "place"))


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, slack: int = 0
                  ) -> DataFrame:
    """``search_index`` over a new, stored index of ``docs`` (doc_id, text).

    A NULL or empty text has no words, and an item without words is never
    found. Repeated rows are documents of their own; rows of ``items`` with one
    item_id are one item. Other columns are left out.
    """
    return search_index(stored(build_index(docs), **LONG_ROWS), items, window, slack)


def covered_words(passages: Column) -> Column:
    """How many words lie inside the passages (first, end); common words count once."""
    spans = F.array_sort(F.transform(passages, lambda p: F.struct(p["first"], p["end"])))
    empty = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("upto"))
    return F.aggregate(spans, empty, lambda seen, p: F.struct(
        (seen["words"] + F.greatest(F.lit(0), p["end"] - F.greatest(p["first"], seen["upto"])))
        .alias("words"), F.greatest(seen["upto"], p["end"]).alias("upto")))["words"]


def contamination_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: words inside exact windows of benchmark items, and which items these are."""
    found = find_passages(docs, items)
    ids = F.array_sort(F.array_distinct(F.transform(
        "found", lambda p: F.coalesce(p["item_id"].cast("string"), F.lit("")))))
    return found.select(
        "doc_id", "n_words", covered_words(F.col("found")).alias("n_hit"), ids.alias("ids")).select(
        "doc_id", "n_words", "n_hit", F.size("ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
