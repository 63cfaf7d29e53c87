"""SimHash near-duplicates: deletion-variant signatures and an equality join.

A fingerprint has 64 bits. Cut into two halves, two fingerprints that differ in
at most two bits have a half that differs in at most one. Halves are indexed
with each one bit left out, so that such halves share a key; pairs with equal
keys are then checked over all bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurefold.llm.components import connected_components
from featurefold.session import cut_lineage

SEED = 42
LOW_HALF = 0xFFFFFFFF


def fingerprint(text: str | None, shingle: int) -> int:
    """Bit i is set if it is set in over half of the shingles' hashes; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, grams, repeat(SEED))), np.uint8)
    set_bits = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 8 * 65536):
        bits = np.unpackbits(hashes[start:start + 8 * 65536]).reshape(-1, 64)
        set_bits += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * set_bits > len(hashes) // 8).tobytes(), "big")


def add_fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Adds ``fp``, the fingerprint of the whole text as a signed long.

    ASCII letters are lower-cased, words are runs of non-space characters, and
    repeated shingles count as often as they occur. A text with fewer words
    than a shingle is one shingle; a NULL or empty text has fingerprint 0.
    """
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            texts = batch.column(batch.schema.get_field_index("text"))
            made = np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64)
            kept = [i for i, name in enumerate(batch.schema.names) if name != "fp"]
            yield pa.RecordBatch.from_arrays(
                [batch.column(i) for i in kept] + [pa.array(made.view(np.int64))],
                [batch.schema.names[i] for i in kept] + ["fp"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "fp"]
    return docs.mapInArrow(batches, ", ".join([*fields, "fp bigint"]))


def link_fingerprints(fps: DataFrame) -> DataFrame:
    """All pairs (a, b) of the distinct longs ``fp`` that differ in one or two bits.

    Keys: the upper half with each bit left out in turn finds halves that
    differ in one bit or none; the whole lower half finds pairs whose upper
    halves differ in two. A pair is kept under one key only. No fingerprint has
    more than 2,080 partners, so the result grows with the fingerprints.
    """
    upper = F.shiftrightunsigned("fp", 32)
    without_bit = F.transform(F.sequence(F.lit(0), F.lit(31)), lambda i: F.struct(
        i.alias("bit"),
        upper.bitwiseAND(F.bitwise_not(F.call_function("shiftleft", F.lit(1).cast("long"), i)))
        .alias("half")))
    whole = F.array(F.struct(F.lit(32).alias("bit"),
                             F.col("fp").bitwiseAND(F.lit(LOW_HALF)).alias("half")))
    keyed = (fps.select("fp", F.explode(F.concat(without_bit, whole)).alias("k"))
             .select("fp", (F.call_function("shiftleft", F.col("k.bit").cast("long"), F.lit(32))
                            .bitwiseOR(F.col("k.half"))).alias("key")))
    differing = F.col("l.fp").bitwiseXOR(F.col("r.fp"))
    upper_bits = F.bit_count(F.shiftrightunsigned(differing, 32))
    bit = F.shiftright(F.col("l.key"), 32)
    return (keyed.alias("l").join(keyed.alias("r"), (F.col("l.key") == F.col("r.key"))
                                  & (F.col("l.fp") < F.col("r.fp"))
                                  & (F.bit_count(differing) <= 2)
                                  & F.when(upper_bits == 0, bit == 0)
                                  .when(upper_bits == 2, bit == 32).otherwise(bit < 32))
            .select(F.col("l.fp").alias("a"), F.col("r.fp").alias("b")))


def simhash_groups(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Adds ``fp``, ``component_id`` and ``group_fp`` to ``docs``.

    Fingerprints that differ in at most two bits are linked, directly or by way
    of others; component_id is the smallest doc_id of the group. Equal
    fingerprints are one node, however many documents share them. Repeated rows
    and ids are kept; the id is NULL only where a whole group has none. Groups
    can share an id or have none, so group_fp, the smallest fingerprint of the
    group, tells them apart.
    """
    marked = cut_lineage(add_fingerprints(docs.drop("component_id", "group_fp"), shingle))
    firsts = cut_lineage(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(link_fingerprints(firsts.select("fp")))
    joined = firsts.join(roots, firsts.fp == roots.node, "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root"))
    groups = joined.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = joined.join(groups, "root").select("fp", "component_id", F.col("root").alias("group_fp"))
    return marked.join(found, "fp").select(
        *[c for c in marked.columns if c != "fp"], "fp", "component_id", "group_fp")


def simhash_report(docs: DataFrame) -> DataFrame:
    """Per document: its fingerprint as 16 hex digits and its group's smallest id."""
    return simhash_groups(docs.select("doc_id", "text")).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
