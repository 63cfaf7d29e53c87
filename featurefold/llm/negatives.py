"""Hard negatives: rows of another label that score close to an anchor's positives.

All anchors are compared with all rows, in blocks. A block's scores come from
matrix products, a few anchors and rows at a time, and only scores that can still
be among an anchor's best are looked at one by one.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurefold.llm.storage import stored

POSITIVES = 5
NEGATIVES = 10
#: Scores of a negative in percent of the positive's.
LEAST, MOST = 30, 90
BLOCK_ROWS = 1 << 16
#: Anchors that are worth a block of their own, and the most such blocks.
BLOCK_ANCHORS, ANCHOR_BLOCKS = 1 << 10, 8
STEP_ANCHORS, FIRST_ROWS, STEP_ROWS = 1 << 8, 1 << 5, 1 << 11
#: Whole numbers up to this size are exact in double precision.
EXACT = 1 << 53
NUMBERS = np.iinfo(np.int64)


def usable_rows(rows: DataFrame) -> DataFrame:
    """(vec_id, label, vector): rows with an id, a label and finite numbers only.

    Components become floor(256 * x). Rows that repeat an id count as one, the
    one with the least label and vector.
    """
    known = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    return (rows.where(known & (F.size("embedding") > 0) & F.col("vec_id").isNotNull()
                       & F.col("label").isNotNull())
            .groupBy("vec_id").agg(F.min(F.struct("label", vector.alias("vector"))).alias("row"))
            .select("vec_id", "row.label", "row.vector"))


def _matrix(table: pa.Table, name: str) -> np.ndarray:
    values = table[name].combine_chunks()
    return values.flatten().to_numpy().reshape(len(table), -1)


class Best:
    """The ``k`` highest scores of each group, ties by the smaller id."""

    def __init__(self, groups: int, k: int):
        self.k = k
        self.group, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))
        #: What a group's next score must reach.
        self.least = np.full(groups, NUMBERS.min)

    def add(self, group: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        group, score, ids = (np.append(a, b) for a, b in (
            (self.group, group), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, group))
        group, score, ids = group[order], score[order], ids[order]
        rank = np.arange(len(group)) - np.searchsorted(group, group)
        kept, last = rank < self.k, rank == self.k - 1
        self.group, self.score, self.id = group[kept], score[kept], ids[kept]
        self.least[group[last]] = score[last]


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact inner products of the rows of ``a`` with those of ``b``, whole numbers.

    Products of doubles are many times faster, and exact as long as no sum can
    exceed EXACT; the vectors' lengths bound the sums.
    """
    x, y = a.astype(float), b.astype(float)
    longest = np.sqrt(np.einsum("ij,ij->i", x, x).max() * np.einsum("ij,ij->i", y, y).max())
    return (x @ y.T).astype(np.int64) if longest < EXACT / 2 else a @ b.T


def best_in_block(anchors: pa.Table, rows: pa.Table, alike: bool, least: np.ndarray,
                  most: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(range, score, id) of the ``k`` best rows for each range of scores of each anchor.

    ``least`` and ``most`` hold a row per anchor and a column per range; ranges
    are numbered row by row. Labels are equal if ``alike``, else they differ; no
    anchor meets itself.
    """
    found, many = [(np.zeros(0, np.int64),) * 3], least.shape[1]
    if not len(anchors) or not len(rows):
        return found[0]
    ids, labels = ([t[c].to_numpy() for t in (anchors, rows)] for c in ("vec_id", "label"))
    vectors = [_matrix(t, "vector") for t in (anchors, rows)]
    for first in range(0, len(anchors), STEP_ANCHORS):
        some = slice(first, first + STEP_ANCHORS)
        low, high = least[some], most[some]
        best, top = Best(low.size, k), high.max(axis=1)
        # Short steps come first, so that little is ranked before the best scores are known.
        start, step = 0, FIRST_ROWS
        while start < len(rows):
            others = slice(start, start + step)
            scores = inner_products(vectors[0][some], vectors[1][others])
            needed = np.maximum(low, best.least.reshape(low.shape))
            open_ranges = np.where(needed <= high, needed, NUMBERS.max)
            a, r = np.nonzero((scores >= open_ranges.min(axis=1)[:, None])
                              & (scores <= top[:, None])
                              & ((labels[0][some, None] == labels[1][others]) == alike)
                              & (ids[0][some, None] != ids[1][others]))
            score = scores[a, r]
            pair, of = np.nonzero((score[:, None] >= needed[a]) & (score[:, None] <= high[a]))
            best.add(a[pair] * many + of, score[pair], ids[1][others][r[pair]])
            start, step = start + step, min(2 * step, STEP_ROWS)
        found.append((best.group + first * many, best.score, best.id))
    return tuple(map(np.concatenate, zip(*found)))


def positives_in_block(anchors: pa.Table, rows: pa.Table) -> pa.Table:
    """The best rows of each anchor's own label."""
    every = np.full((len(anchors), 1), NUMBERS.min), np.full((len(anchors), 1), NUMBERS.max)
    anchor, score, ids = best_in_block(anchors, rows, True, *every, POSITIVES)
    return pa.table({"anchor_id": anchors["vec_id"].take(pa.array(anchor)),
                     "vec_id": ids, "score": score})


def negatives_in_block(anchors: pa.Table, rows: pa.Table) -> pa.Table:
    """The best rows of other labels for each positive of each anchor, within its limits."""
    positives = anchors["positives"].combine_chunks()
    positive = positives.flatten()
    owner = positives.value_parent_indices().to_numpy()
    group = owner * POSITIVES + np.arange(len(owner)) - np.searchsorted(owner, owner)
    score = positive.field("score").to_numpy()
    least, most = np.ones((2, len(anchors) * POSITIVES), np.int64) * [[1], [0]]
    least[group], most[group] = -(-LEAST * score // 100), MOST * score // 100
    found, scores, ids = best_in_block(anchors, rows, False, least.reshape(-1, POSITIVES),
                                       most.reshape(-1, POSITIVES), NEGATIVES)
    place = np.zeros(len(least), np.int64)
    place[group] = np.arange(len(group))
    place = pa.array(place[found])
    return pa.table({
        "anchor_id": anchors["vec_id"].take(pa.array(found // POSITIVES)),
        "positive_id": positive.field("vec_id").take(place),
        "positive_score": positive.field("score").take(place),
        "vec_id": ids, "score": scores})


def compare_all(anchors: DataFrame, rows: DataFrame, compare: Callable, schema: str) -> DataFrame:
    """``compare`` over every block of anchors and every block of rows of one vector length."""
    many = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asking = anchors.count()
    blocks = {"a": max(1 + asking // BLOCK_ROWS, min(1 + asking // BLOCK_ANCHORS, ANCHOR_BLOCKS))}
    blocks["r"] = max(-(-many // blocks["a"]), 1 + rows.count() // BLOCK_ROWS)

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        numbers = F.sequence(*[F.lit(n).cast("long") for n in (0, blocks[other] - 1)])
        return side.select("*", F.size("vector").alias("size"),
                           F.pmod(F.xxhash64("vec_id"), F.lit(blocks[own])).alias(own),
                           F.explode(numbers).alias(other)).groupBy("size", "a", "r")

    return dealt(anchors, "a", "r").cogroup(dealt(rows, "r", "a")).applyInArrow(compare, schema)


def first_ranked(rows: DataFrame, by: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "vec_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, is_anchor: Column) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``rows`` has vec_id, embedding and label; other columns are left out. An
    anchor's positives are the first 5 other rows of its label, and for each of
    them come the first 10 rows of other labels that score 30 to 90 percent of
    it. A score is the inner product of the vectors in steps of 1/256 and must
    fit in 64 bits; higher ones come first, then smaller ids. Rows without an id,
    a label or a vector of finite numbers take no part, rows that repeat an id
    count as one, and vectors of different lengths are never compared.
    """
    rows = stored(usable_rows(rows))
    anchors = rows.where(is_anchor)
    positives = first_ranked(compare_all(
        anchors, rows, positives_in_block, "anchor_id bigint, vec_id bigint, score bigint"),
        ["anchor_id"], POSITIVES)
    asked = stored(anchors.join(
        positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(
            F.collect_list(F.struct("vec_id", "score")).alias("positives")), "vec_id"))
    negatives = compare_all(
        asked, rows, negatives_in_block, "anchor_id bigint, positive_id bigint, "
        "positive_score bigint, vec_id bigint, score bigint")
    return first_ranked(negatives, ["anchor_id", "positive_id"], NEGATIVES).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
