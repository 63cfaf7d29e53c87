"""Near-duplicate lines: an exact set-similarity join over the words of lines.

A line is the set of its words. Words are ordered by rarity, so two similar
lines must share one of their few rarest words. Lines that do are paired unless
their sizes, the places of the shared word or a bit sketch of their words rule
the similarity out; then their words are compared. Of similar lines, the later
one is removed.

In a large group of near copies every line shares rare words with every other.
Lines are therefore first compared with the earliest line that holds the same
ones; only lines which that leaves open are joined with all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurefold.llm.quality import words_of
from featurefold.llm.storage import stored

SIMILARITY = 0.8
RARITY_BUCKETS = 1 << 16
CHUNK_BYTES = 1 << 19
WIDE_FROM = 41
#: From so many lines with one rare word on, they are first compared with the earliest of them.
COMMON = 16
SPACES = np.isin(np.arange(256), [32, *range(9, 14)])
BYTE_CODES = np.random.default_rng(1).integers(1 << 63, size=256, dtype=np.uint64)
STEP = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits."""
    values = (values ^ values >> np.uint64(31)) * STEP
    values = (values ^ values >> np.uint64(29)) * STEP
    return values ^ values >> np.uint64(32)


def _chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row borders) of runs of whole texts of about CHUNK_BYTES."""
    filled = pc.fill_null(texts, "").cast(pa.large_binary())
    _, borders, data = filled.buffers()
    borders = np.frombuffer(borders, np.int64)[filled.offset:filled.offset + len(filled) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    row = 0
    while row < len(filled):
        end = max(row + 1, int(np.searchsorted(borders, borders[row] + CHUNK_BYTES, "right")) - 1)
        yield row, data[borders[row]:borders[end]], borders[row:end + 1] - borders[row]
        row = end


def _hashed_words(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place and 64-bit hash of every word; words end at white space and at ``borders``."""
    inside = ~SPACES[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    rows = borders[borders < len(data)]
    opens[rows] = inside[rows]
    first = np.flatnonzero(opens[inside])
    if not len(first):
        return first, first.astype(np.uint64)
    codes = BYTE_CODES[data[inside]]
    lengths = np.diff(first, append=len(codes))
    powers = np.cumprod(np.full(lengths.max(), STEP))
    codes *= powers[np.arange(len(codes)) - np.repeat(first, lengths)]
    return np.flatnonzero(opens), _mixed(np.add.reduceat(codes, first))


def word_ranks(docs: DataFrame) -> np.ndarray:
    """The place by rarity, over all texts, of each hash bucket of words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(RARITY_BUCKETS, np.int64)
        for batch in batches:
            for _, data, borders in _chunks(batch["text"]):
                buckets = (_hashed_words(data, borders)[1] >> np.uint64(48)).astype(np.int64)
                total += np.bincount(buckets, minlength=RARITY_BUCKETS)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    total = np.zeros(RARITY_BUCKETS, np.int64)
    for row in (docs.select("text").mapInArrow(count, "bucket bigint, n bigint")
                .groupBy("bucket").agg(F.sum("n").alias("n")).toLocalIterator()):
        total[row.bucket] = row.n
    return np.argsort(np.argsort(total, kind="stable"))


def _line_features(data: np.ndarray, borders: np.ndarray, ranks: np.ndarray) -> dict | None:
    """Row, line number and set features of every line with a word."""
    starts, hashes = _hashed_words(data, borders)
    if not len(starts):
        return None
    row = np.searchsorted(borders, starts, "right") - 1
    breaks = np.flatnonzero(data == 10)
    number = np.searchsorted(breaks, starts)
    line = number + row  # distinct over the chunk, as every row adds one
    keys = (ranks[(hashes >> np.uint64(48)).astype(np.int64)] << 47
            | (hashes & np.uint64((1 << 47) - 1)).astype(np.int64))
    order = np.lexsort((keys, line))
    keys, line = keys[order], line[order]
    fresh = np.append(True, (keys[1:] != keys[:-1]) | (line[1:] != line[:-1]))
    keys, line, order = keys[fresh], line[fresh], order[fresh]
    first = np.flatnonzero(np.append(True, line[1:] != line[:-1]))
    size = np.diff(first, append=len(keys))
    row, number = row[order[first]], number[order[first]]
    prefix = size - np.ceil(SIMILARITY * size - 1e-9).astype(np.int64) + 1
    rare = np.arange(len(keys)) - np.repeat(first, size) < np.repeat(prefix, size)
    one, spot = np.int64(1), keys >> 6 & 511
    bits = one << (spot & 63)
    wide = np.stack([np.bitwise_xor.reduceat(np.where(spot >> 6 == part, bits, 0), first)
                     for part in range(8)], axis=1)
    long = size >= WIDE_FROM
    return {
        "row": row,
        "line": pa.array((number - np.searchsorted(breaks, borders[row])).astype(np.int32)),
        "set": pa.array(np.add.reduceat(_mixed(keys.view(np.uint64)), first).view(np.int64)),
        "size": pa.array(size.astype(np.int32)),
        "rarest": pa.ListArray.from_arrays(
            pa.array(np.append(0, np.cumsum(prefix)).astype(np.int32)),
            pa.array(keys[rare].astype(np.int32))),
        "sketch": pa.array(np.bitwise_xor.reduceat(one << (keys & 63), first)),
        "wide": pa.ListArray.from_arrays(
            pa.array(np.append(0, np.cumsum(long * 8)).astype(np.int32)),
            pa.array(wide[long].ravel())),
    }


def line_sets(docs: DataFrame, ranks: np.ndarray) -> DataFrame:
    """(doc_id, version, line, set, size, rarest, sketch, wide) of every line with a word.

    ``set`` is a hash of the line's word set, ``rarest`` holds short hashes of
    the words that any similar line must meet, rarest first, and bit i of
    ``sketch`` says whether an odd number of the words fall on i. Lines of over
    40 words also have a ``wide`` sketch of 512 bits; for others it is empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data, borders in _chunks(batch["text"]):
                found = _line_features(data, borders, shared.value)
                if found:
                    rows = pa.array(found.pop("row") + start)
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": batch["doc_id"].take(rows),
                        "version": batch["version"].take(rows), **found})

    return docs.select("doc_id", "version", "text").mapInArrow(
        sets, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, version bigint, line int, "
        "set bigint, size int, rarest array<int>, sketch bigint, wide array<bigint>")


def _rare_words(sets: DataFrame) -> DataFrame:
    return sets.select("id", "size", "sketch", F.posexplode("rarest").alias("place", "word"))


def _most_apart(size: Column, other: Column) -> Column:
    """In how many words similar sets of these sizes can differ."""
    return size + other - 2 * _least_shared(size, other)


def _least_shared(size: Column, other: Column) -> Column:
    return F.ceil((size + other) * (SIMILARITY / (1 + SIMILARITY)) - 1e-9)


def plausible_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """(later, earlier, apart) of the pairs that sizes and sketches don't rule out.

    ``apart`` is the number of bits in which their short sketches differ.
    """
    for side in ("later", "earlier"):
        pairs = pairs.join(sets.select(F.col("id").alias(side), F.struct(
            "size", "sketch", "wide").alias(f"{side}_set")), side)
    later, earlier = F.col("later_set"), F.col("earlier_set")
    most = _most_apart(later["size"], earlier["size"])
    apart = F.bit_count(later["sketch"].bitwiseXOR(earlier["sketch"]))
    bits = F.aggregate(
        F.zip_with(later["wide"], earlier["wide"], lambda x, y: F.bit_count(x.bitwiseXOR(y))),
        F.lit(0), lambda total, n: total + n)
    one_short = (F.size(later["wide"]) == 0) | (F.size(earlier["wide"]) == 0)
    return (pairs.where((apart <= most) & (one_short | (bits <= most)))
            .select("later", "earlier", apart.alias("apart")))


def leader_pairs(sets: DataFrame) -> DataFrame:
    """(later, earlier): a set and the one that comes first for most of its common rare words."""
    words = _rare_words(sets).select("id", "word")
    leaders = words.groupBy("word").agg(F.min("id").alias("earlier"), F.count("*").alias("n"))
    return (words.join(leaders.where(F.col("n") >= COMMON).drop("n"), "word").where("earlier < id")
            .groupBy(F.col("id").alias("later"), "earlier").agg(F.count("*").alias("shared"))
            .groupBy("later").agg(F.max_by("earlier", "shared").alias("earlier")))


def candidate_pairs(led: DataFrame, sets: DataFrame) -> DataFrame:
    """(later, earlier): a set that isn't in ``led`` and one before it that may be similar.

    All words that two sets share come at or after the rarest of them, so the
    words from there on must be enough in both. Sets in ``led`` look for no
    partner: their size is negative, which fails every comparison of ``l``. Both
    sides of the join are thus the same rows, which Spark shuffles once.
    """
    words = _rare_words(sets.join(led, F.col("id") == F.col("later"), "left").withColumn(
        "size", F.when(F.col("later").isNull(), F.col("size")).otherwise(-F.col("size"))))
    size, other = F.col("l.size"), F.abs("e.size")
    return (words.alias("l").join(
        words.alias("e"),
        (F.col("l.word") == F.col("e.word")) & (F.col("e.id") < F.col("l.id"))
        & (F.least(size, other) >= SIMILARITY * F.greatest(size, other) - 1e-9)
        & (F.least(size - F.col("l.place"), other - F.col("e.place"))
           >= _least_shared(size, other))
        & (F.bit_count(F.col("l.sketch").bitwiseXOR(F.col("e.sketch")))
           <= _most_apart(size, other)))
        .select(F.col("l.id").alias("later"), F.col("e.id").alias("earlier")).distinct())


def line_texts(pairs: DataFrame, places: DataFrame, docs: DataFrame) -> DataFrame:
    """(id, text): one line for every set in ``pairs``; each document is split once."""
    wanted = (pairs.select(F.explode(F.array("later", "earlier")).alias("id")).distinct()
              .join(places, "id").groupBy("doc_id", "version")
              .agg(F.collect_list(F.struct("id", "line")).alias("wanted")))
    found = F.transform(F.array(F.split("text", "\n")), lambda lines: F.transform(
        "wanted", lambda w: F.struct(w["id"].alias("id"), F.get(lines, w["line"]).alias("text"))))
    return (docs.alias("d").join(wanted.alias("r"), _same_document("r"))
            .select(F.inline(found[0])).dropDuplicates(["id"]))


def similar_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``later`` sets of the pairs whose words are similar."""
    both = pairs.join(texts.toDF("later", "text_l"), "later").join(
        texts.toDF("earlier", "text_e"), "earlier")
    sizes = both.select("later", F.array_distinct(words_of(F.col("text_l"))).alias("l"),
                        F.array_distinct(words_of(F.col("text_e"))).alias("e")).select(
        "later", F.size(F.array_intersect("l", "e")).alias("shared"),
        (F.size("l") + F.size("e")).alias("both"))
    return sizes.where(F.col("shared") >= SIMILARITY * (F.col("both") - F.col("shared")) - 1e-9
                       ).select("later").distinct()


def _same_document(other: str) -> Column:
    return (F.col("d.doc_id").eqNullSafe(F.col(f"{other}.doc_id"))
            & (F.col("d._version") == F.col(f"{other}.version")))


def later_sets(sets: DataFrame, places: DataFrame, docs: DataFrame) -> DataFrame:
    """``later``: ids of the sets that are similar to an earlier one.

    Each step takes only sets that the steps before it left open: first the
    set that leads most of their rare words, then the candidate with the nearest
    sketch, then all candidates.
    """
    leaders = stored(plausible_pairs(leader_pairs(sets), sets))
    led = stored(similar_pairs(leaders.drop("apart"), stored(line_texts(leaders, places, docs))))
    pairs = stored(plausible_pairs(candidate_pairs(led, sets), sets))
    texts = stored(line_texts(pairs, places, docs))
    near = stored(similar_pairs(pairs.groupBy("later").agg(
        F.min_by("earlier", "apart").alias("earlier")), texts))
    rest = similar_pairs(pairs.join(near, "later", "left_anti").select("later", "earlier"), texts)
    return led.union(near).union(rest)


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Removes every line that is similar to an earlier one, in any document.

    Similar: the word sets have a Jaccard similarity of 0.8 or more. Lines are
    ordered by doc_id (NULL first) and place; an earlier line counts whether it
    stays or not. Lines without words stay. ``docs`` keeps its rows and
    columns; text is what is left, and ``n_removed`` is added. Rows with equal
    doc_id and text count as one document. A NULL text stays NULL.
    """
    versioned = docs.withColumn("_version", F.xxhash64("text"))
    lines = stored(line_sets(versioned.select(
        "doc_id", F.col("_version").alias("version"), "text"), word_ranks(docs))
        .withColumn("row", F.monotonically_increasing_id()))
    # Ids follow the order of the sets' first lines.
    places = stored(lines.groupBy("set").agg(
        F.min(F.struct("doc_id", "version", "line", "row")).alias("first")).orderBy("first")
        .select(F.monotonically_increasing_id().alias("id"), "set", "first.*"))
    sets = stored(places.select("id", "row").join(
        lines.select("row", "size", "rarest", "sketch", "wide"), "row").drop("row"))
    later = later_sets(sets, places.select("id", "doc_id", "version", "line"),
                       versioned.select("doc_id", "_version", "text"))
    marked = places.join(later.withColumnRenamed("later", "id").withColumn("later", F.lit(True)),
                         "id", "left")
    is_first = (F.col("l.doc_id").eqNullSafe(F.col("f.doc_id"))
                & (F.col("l.version") == F.col("f.version")) & (F.col("l.line") == F.col("f.line")))
    removed = (lines.select("doc_id", "version", "line", "set").alias("l")
               .join(marked.alias("f"), F.col("l.set") == F.col("f.set"))
               .where(F.col("f.later") | ~is_first)
               .groupBy("l.doc_id", "l.version").agg(F.collect_set("l.line").alias("gone")))
    kept = F.transform(F.array(F.split("d.text", "\n")), lambda all_lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("r.gone")),
        lambda i: F.get(all_lines, i)), "\n"))[0]
    names = [c for c in docs.columns if c != "n_removed"]
    text = F.when(F.col("r.gone").isNull(), F.col("d.text")).otherwise(kept).alias("text")
    return (versioned.alias("d").join(removed.alias("r"), _same_document("r"), "left")
            .select(*[text if c == "text" else F.col(f"d.{c}") for c in names],
                    F.when(F.col("r.gone").isNull(), 0).otherwise(F.size("r.gone")).cast("long")
                    .alias("n_removed")))


def repeated_line_report(docs: DataFrame) -> DataFrame:
    """Per document: how many lines were removed, and what is left of the text."""
    return drop_repeated_lines(docs.select("doc_id", "text")).select(
        "doc_id", "n_removed", F.length("text").cast("long").alias("kept_chars"),
        F.sha2("text", 256).alias("kept_sha256"))
