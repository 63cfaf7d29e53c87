"""Exact removal of repeated passages with suffix arrays.

A passage of PASSAGE bytes is repeated if it also starts anywhere else. Each
passage is assigned to an anchor: the smallest hash of ANCHOR bytes in it, so
equal passages have equal anchors. Passages around anchors that occur once are
unique; the others are gathered by anchor in shards, and each shard's suffix
array, built by induced sorting, shows which of them really agree in all bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featurefold.llm.suffixes import common_prefixes, suffix_array
from featurefold.llm.storage import stored

PASSAGE = 400
ANCHOR = 64
SHARD_BYTES = 4_000_000
FILTER_BITS = 1 << 26

BASE = np.uint64(0x9E3779B97F4A7C15)
BYTE_CODES = np.random.default_rng(3).integers(1, 1 << 63, 256, np.uint64)
PLACE = np.uint64((1 << 24) - 1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE to the power of i, and its inverse, modulo 2**64."""
    if len(_powers[0]) < size:
        for k, base in enumerate((int(BASE), pow(int(BASE), -1, 1 << 64))):
            steps = np.full(2 * size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:size], _powers[1][:size]


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ h >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ h >> np.uint64(29)


def anchored_runs(data: bytes) -> tuple[np.ndarray, ...]:
    """Runs of passage starts with one anchor: (key, content hash, first, last start)."""
    size = len(data)
    if size < PASSAGE:
        none = np.zeros(0, np.int64)
        return none, none, none, none
    up, down = _powers_to(size + 1)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(BYTE_CODES[np.frombuffer(data, np.uint8)] * up[:-1], out=sums[1:])
    keys = _mixed((sums[ANCHOR:] - sums[:-ANCHOR]) * down[:size - ANCHOR + 1])
    packed = keys & ~PLACE | np.arange(len(keys), dtype=np.uint64) & PLACE
    # Minimum over every PASSAGE - ANCHOR + 1 keys, from blockwise running minima.
    width, starts = PASSAGE - ANCHOR + 1, size - PASSAGE + 1
    blocks = np.pad(packed, (0, -len(packed) % width), constant_values=~np.uint64(0)
                    ).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(back[:starts], ahead[width - 1:width - 1 + starts])
    first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    last = np.append(first[1:], starts) - 1
    at = first + ((least[first] & PLACE).astype(np.int64) - first & int(PLACE))
    content = _mixed((sums[last + PASSAGE] - sums[first]) * down[first]
                     + (last - first).astype(np.uint64))
    return keys[at].view(np.int64), content.view(np.int64), first, last


def _encoded(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


def _anchors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        found = [anchored_runs(_encoded(text))[0] for text in frame["text"]]
        keys, n = np.unique(np.concatenate([*found, np.zeros(0, np.int64)]), return_counts=True)
        yield pd.DataFrame({"key": keys, "n": n})


def _repeated_filter(docs: DataFrame) -> np.ndarray:
    """One bit per hashed anchor that occurs twice or more; its size is fixed."""
    repeated = docs.select("text").mapInPandas(_anchors, "key bigint, n bigint").groupBy(
        "key").agg(F.sum("n").alias("n")).where("n > 1")
    bit = F.pmod("key", F.lit(FILTER_BITS))
    words = repeated.groupBy(F.shiftright(bit, 6).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int")))
        .alias("bits"))
    found = words.toPandas()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[found["word"].to_numpy(np.int64)] = found["bits"]
    return bits


def repeated_starts(rows: pd.DataFrame) -> pd.DataFrame:
    """Which passages of a shard's distinct runs are repeated.

    Returns per run the ranges of passage starts, counted from the run's start.
    A run whose bytes occur twice is repeated as a whole.
    """
    several = rows.groupby("key")["key"].transform("size").to_numpy() > 1
    flags = [np.full(len(b) - PASSAGE + 1, n > 1) for b, n in zip(rows["bytes"], rows["n"])]
    if several.any():
        chosen = np.flatnonzero(several)
        parts = [rows["bytes"].iat[i] for i in chosen]
        # No byte of UTF-8 is 255, so one ends each run; 0 ends the shard.
        text = np.frombuffer(b"\xfe".join(parts), np.uint8).astype(np.int64) + 1
        text = np.append(text, 0)
        before, common = common_prefixes(text, suffix_array(text))
        alike = np.flatnonzero(common >= PASSAGE)
        twice = np.zeros(len(text), bool)
        twice[alike] = twice[before[alike]] = True
        at = 0
        for i, part in zip(chosen, parts):
            flags[i] |= twice[at:at + len(flags[i])]
            at += len(part) + 1
    ranges = []
    for flag in flags:
        edges = np.flatnonzero(np.diff(np.concatenate([[0], flag.astype(np.int8), [0]])))
        ranges.append(edges)
    return pd.DataFrame({"key": rows["key"], "content": rows["content"], "edges": ranges})


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Removes every byte that a repeated passage covers, judged on the input.

    Texts count as UTF-8 bytes; passages never cross documents, and may repeat
    and overlap within one. Adds ``spans``, the maximal removed byte ranges as
    an array of edges (from, to, from, to, ...), and ``kept``, the other bytes.
    A NULL text is empty. Repeated rows are copies of each other. Added columns
    replace those of the same name.
    """
    bits = docs.sparkSession.sparkContext.broadcast(_repeated_filter(docs))
    # As text, ids of every type pass through pandas unchanged, NULL included.
    name, version = F.col("doc_id").cast("string"), F.xxhash64("text")

    def runs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows, held = [], 0
            for doc_id, version, text in frame.itertuples(index=False):
                data = _encoded(text)
                keys, content, first, last = anchored_runs(data)
                bit = keys % FILTER_BITS
                hit = np.flatnonzero(bits.value[bit >> 6] >> (bit & 63) & 1)
                _, one, which = np.unique(content[hit], return_index=True, return_inverse=True)
                order = np.argsort(which, kind="stable")
                starts = np.split(first[hit][order], np.cumsum(np.bincount(which))[:-1])
                for i, places in zip(hit[one], starts):
                    part = data[first[i]:last[i] + PASSAGE]
                    rows.append((doc_id, version, keys[i], content[i], places, part))
                    held += len(part)
                if held > 8_000_000:
                    yield pd.DataFrame(rows, columns=names)
                    rows, held = [], 0
            yield pd.DataFrame(rows, columns=names)

    names = ["doc_id", "version", "key", "content", "starts", "bytes"]
    found = stored(docs.select(name, version, "text").mapInPandas(
        runs, "doc_id string, version bigint, key bigint, content bigint, starts array<int>, "
        "bytes binary"))
    total = found.agg(F.sum(F.length("bytes"))).head()[0] or 0
    shards = int(total // SHARD_BYTES) + 1
    edges = (found.groupBy("key", "content", "bytes").agg(F.sum(F.size("starts")).alias("n"))
             .groupBy(F.pmod(F.xxhash64("key"), F.lit(shards)).alias("shard"))
             .applyInPandas(lambda rows: repeated_starts(rows),
                            "key bigint, content bigint, edges array<int>"))
    ranges = (found.drop("bytes").join(edges.where(F.size("edges") > 0), ["key", "content"])
              .groupBy("doc_id", "version")
              .agg(F.collect_set(F.struct("starts", "edges")).alias("ranges")))
    kept_columns = [c for c in docs.columns if c not in ("spans", "kept")]
    text_at = kept_columns.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, found = batch.columns
            spans, kept = [], []
            for text, ranges in zip(columns[text_at].to_pylist(), found.to_pandas()):
                data = np.frombuffer(_encoded(text), np.uint8)
                depth = np.zeros(len(data) + 1, np.int32)
                for part in ranges if ranges is not None else ():
                    places, edge = np.asarray(part["starts"]), np.asarray(part["edges"])
                    np.add.at(depth, np.add.outer(places, edge[::2]), 1)
                    np.add.at(depth, np.add.outer(places, edge[1::2] + PASSAGE - 1), -1)
                gone = np.cumsum(depth[:-1]) > 0
                spans.append(np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]]))))
                kept.append(data[~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(spans, pa.list_(pa.int32())), pa.array(kept, pa.binary())],
                [*kept_columns, "spans", "kept"])

    schema = StructType([*docs.select(kept_columns).schema,
                         *StructType.fromDDL("spans array<int>, kept binary")])
    return (docs.alias("d").join(
        ranges.alias("r"), F.col("d.doc_id").cast("string").eqNullSafe(F.col("r.doc_id"))
        & (F.xxhash64("d.text") == F.col("r.version")), "left")
        .select(*[f"d.{c}" for c in kept_columns], "r.ranges")
        .mapInArrow(cut, schema))


def repeated_passage_report(docs: DataFrame) -> DataFrame:
    """Per document: bytes, removed bytes, removed ranges and a digest of what is left."""
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return remove_repeated_passages(docs.select("doc_id", "text")).select(
        "doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.length("kept")).alias("n_removed"),
        (F.size("spans") / 2).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
