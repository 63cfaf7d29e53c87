"""Embedding near-duplicates with a forest of random-projection trees.

Each tree splits the space again and again near the median of a random
projection. Vectors close to a split go to both sides, and the trees differ, so
near vectors meet in some leaf with high probability. Vectors are compared only
within a leaf, exactly, and linked vectors are united.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurefold.llm.components import connected_components
from featurefold.session import cut_lineage

TREES = 6
LEAF_ROWS = 200
SAMPLE_ROWS = 20_000
SPILL = 0.05
MOST_LEVELS = 16
BLOCK_ROWS = 2048


def fit_trees(sample: np.ndarray, depth: int, trees: int, seed: int) -> list[tuple]:
    """Per tree: one direction a level, the split points a level, and the overlaps.

    Split points are medians of the sample's projections in that node; a node
    that holds no sample row uses its whole level's median.
    """
    random = np.random.default_rng(seed)
    forest = []
    for _ in range(trees):
        ways = random.standard_normal((depth, sample.shape[1]))
        node, cuts = np.zeros(len(sample), np.int64), []
        for level, along in enumerate((sample @ ways.T).T):
            cut = np.full(1 << level, np.median(along))
            order = np.argsort(node, kind="stable")
            nodes, starts = np.unique(node[order], return_index=True)
            for which, rows in zip(nodes, np.split(order, starts[1:])):
                cut[which] = np.median(along[rows])
            node = 2 * node + (along > cut[node])
            cuts.append(cut)
        forest.append((ways, cuts, SPILL * (sample @ ways.T).std(axis=0)))
    return forest


def leaves_of(unit: np.ndarray, tree: tuple, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, leaf) of every vector; a vector near split points is in several leaves.

    A vector passes only the first ``depth`` levels, and then stays to the left.
    """
    ways, cuts, spill = tree
    row, node = np.arange(len(unit)), np.zeros(len(unit), np.int64)
    for level, along in enumerate((unit @ ways.T).T):
        above = along[row] - cuts[level][node]
        ends = depth[row] <= level
        low, high = ends | (above <= spill[level]), ~ends & (above > -spill[level])
        row, node = (np.concatenate([row[low], row[high]]),
                     np.concatenate([2 * node[low], 2 * node[high] + 1]))
    return row, node


def _unit(vectors: pd.Series | list) -> np.ndarray:
    found = np.stack([np.asarray(v, np.float64) for v in vectors])
    found /= np.abs(found).max(axis=1, keepdims=True)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def compare_leaf(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links of the rows marked ``asks`` to all rows of one leaf.

    A pair counts only in the first of the leaves that its vectors share.
    Returns per vector the copies linked to it here and the smallest id that it
    reaches here, never pairs.
    """
    unit, ids = _unit(rows["vector"]), rows["id"].to_numpy()
    copies, leaf = rows["copies"].to_numpy(), rows["leaf"].iat[0]
    asks = np.flatnonzero(rows["asks"].to_numpy())
    codes = [[c for c in found if c < leaf] for found in rows["leaves"]]
    known = {c: i for i, c in enumerate(sorted({c for found in codes for c in found}))}
    earlier = np.zeros((len(rows), len(known)), np.float32)
    for i, found in enumerate(codes):
        earlier[i, [known[c] for c in found]] = 1
    linked = (unit[asks] @ unit.T >= least) & ~(earlier[asks] @ earlier.T > 0)
    linked[np.arange(len(asks)), asks] = False
    n_links = np.zeros(len(rows), np.int64)
    n_links[asks] = linked @ copies
    asking, other = np.nonzero(linked)
    root = ids.copy()
    while len(asking):
        before = root.copy()
        np.minimum.at(root, asks[asking], root[other])
        np.minimum.at(root, other, root[asks[asking]])
        if (before == root).all():
            break
    told = (n_links > 0) | (root != ids)
    return pd.DataFrame({"id": ids[told], "n": n_links[told], "root": root[told]})


def embedding_groups(vectors: DataFrame, least: float = 0.98, seed: int = 7) -> DataFrame:
    """Links vectors of one label whose cosine is ``least`` or more.

    ``vectors`` has vec_id, label and embedding. Equal vectors are compared
    once. Vectors that are NULL, zero or hold NULL or non-finite components, and
    rows without a label, link with nothing, and vectors of different lengths
    do not link. Each length has trees of its own, fitted on about SAMPLE_ROWS
    rows, and the rows of a label pass as many of their levels as it takes to
    get leaves of about LEAF_ROWS; smaller labels are one leaf. Leaves of more
    than BLOCK_ROWS rows are compared by several tasks, each asking for a part
    of the rows.

    Returns vec_id, n_links (other rows linked directly), component_id (the
    smallest vec_id reachable) and kept (vec_id is component_id), a row for
    each row. A NULL vec_id counts for its neighbours but names no group.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0)
                        & F.col("label").isNotNull(), F.lit(False))
    rows = vectors.select("vec_id", "label", "embedding", usable.alias("usable"))
    distinct = cut_lineage(rows.where("usable").groupBy("label", "embedding").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("id", F.monotonically_increasing_id())
        .withColumn("width", F.size("embedding")))
    levels = F.least(F.ceil(F.log2(F.col("count") / LEAF_ROWS)), F.lit(MOST_LEVELS))
    large = cut_lineage(distinct.groupBy("label", "width").count().where(
        F.col("count") > LEAF_ROWS).withColumn("depth", levels.cast("int")))
    split = distinct.join(large, ["label", "width"])
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                            F.col("vec_id").alias("component_id"))
    if distinct.isEmpty():
        return alone.withColumn("kept", F.lit(True))
    forests = {}
    for width, depth, count in large.groupBy("width").agg(F.max("depth"), F.sum("count")).collect():
        share = min(1.0, SAMPLE_ROWS / count)
        sample = [r.embedding for r in split.where((F.col("width") == width) & (
            F.pmod(F.xxhash64("embedding", F.lit(seed)), F.lit(1 << 30)) < int(share * (1 << 30))))
            .select("embedding").toLocalIterator()]
        forests[width] = fit_trees(_unit(sample), depth, TREES, seed)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column(2).to_numpy()
            for width in np.unique(widths):
                part = batch.filter(pa.array(widths == width))
                unit = _unit(part.column(1).to_pylist())
                depth = part.column(3).to_numpy()
                found = [leaves_of(unit, tree, depth) for tree in forests[width]]
                row = np.concatenate([r for r, _ in found])
                leaf = np.concatenate([(t << len(tree[0])) + leaf for t, (tree, (_, leaf))
                                       in enumerate(zip(forests[width], found))])
                order = np.lexsort((leaf, row))
                row, leaf = row[order], leaf[order]
                starts = np.searchsorted(row, np.arange(len(unit) + 1))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(starts, pa.int32()),
                                                              pa.array(leaf, pa.int64()))],
                    ["id", "leaves"])

    places = split.select("id", "embedding", "width", "depth").mapInArrow(
        place, "id bigint, leaves array<bigint>")
    placed = cut_lineage(distinct.join(places, "id", "left").select(
        "id", "label", "width", F.col("embedding").alias("vector"), "copies",
        F.coalesce("leaves", F.array(F.lit(0).cast("long"))).alias("leaves")))
    filled = placed.select("label", "width", F.explode("leaves").alias("leaf")).groupBy(
        "label", "width", "leaf").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    in_leaf = (placed.withColumn("leaf", F.explode("leaves")).join(
        filled.where("blocks > 1"), ["label", "width", "leaf"], "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("asks", F.pmod("id", "blocks") == F.col("block")))
    told = cut_lineage(in_leaf.groupBy("label", "width", "leaf", "block").applyInPandas(
        lambda rows: compare_leaf(rows, least), "id bigint, n bigint, root bigint"))
    roots = connected_components(told.select(F.col("id").alias("a"), F.col("root").alias("b")))
    linked = (distinct.join(told.groupBy("id").agg(F.sum("n").alias("n")), "id", "left")
              .join(roots.withColumnRenamed("node", "id"), "id", "left")
              .withColumn("root", F.coalesce("root", "id")))
    firsts = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    grouped = linked.join(firsts, "root").select(
        "label", "embedding", "component_id",
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (rows.where("usable").join(grouped, ["label", "embedding"])
            .select("vec_id", "n_links", "component_id").union(alone)
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
