"""How far the sources of a language differ in their words.

Every source gives each common word of its language a smoothed share. Two
sources are as far apart as their shares differ in sum, and a source's own words
are those that it uses more than the language does.

These are found with a dominance skyband: a word can't be among the first k if k
others are at least as frequent in the source, at most as frequent in the
language, and come earlier in the alphabet. Each partition drops such words by
itself, the rest are merged and reduced again, and only those left are ranked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurefold.llm.storage import stored
from featurefold.llm.words import LETTERS, chunks, numbered_words

LEAST_DOCUMENTS = 30
SMOOTHING = 5
SCALE = 1_000_000_000
TOP = 50
CHUNK_BYTES = 16_000_000
#: Shares of so many words and sources are compared at once.
CELLS = 1 << 17
STEP = 256


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences of each word, and documents that hold it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in chunks(batch["text"], CHUNK_BYTES):
                numbers, ends, words = numbered_words(batch["text"][start:end], LETTERS)
                groups = pa.StructArray.from_arrays(
                    [batch[c][start:end] for c in ("lang", "source")], ["lang", "source"])
                group = (pc.rank(groups.field(0), tiebreaker="dense").to_numpy().astype(np.int64)
                         * (len(groups) + 1)
                         + pc.rank(groups.field(1), tiebreaker="dense").to_numpy())
                _, first, group = np.unique(group, return_index=True, return_inverse=True)
                many = max(len(words), 1)
                doc = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
                once, n = np.unique(doc * many + numbers, return_counts=True)
                pairs, of = np.unique(group[once // many] * many + once % many,
                                      return_inverse=True)
                owner = groups.take(pa.array(first[pairs // many]))
                yield pa.RecordBatch.from_arrays([
                    owner.field(0), owner.field(1), words.take(pa.array(pairs % many)),
                    pa.array(np.bincount(of, n, len(pairs)).astype(np.int64)),
                    pa.array(np.bincount(of, minlength=len(pairs)))],
                    ["lang", "source", "term", "n", "docs"])

    return (docs.select("lang", "source", "text").mapInArrow(
        count, "lang string, source string, term string, n bigint, docs bigint")
        .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def common_terms(counts: DataFrame, least: int) -> DataFrame:
    """(lang, source, term, n, lang_n, leads) of words in ``least`` documents of their language.

    ``leads`` is true in one row of every word and language.
    """
    term = Window.partitionBy("lang", "term")
    return counts.select(
        "lang", "source", "term", "n", F.sum("n").over(term).alias("lang_n"),
        (F.min("source").over(term) == F.col("source")).alias("leads"),
        F.sum("docs").over(term).alias("_docs")).where(F.col("_docs") >= least).drop("_docs")


def share(n: Column, total: Column, terms: Column) -> Column:
    """1 + floor(SCALE * (n + 5) / (total + 5 * terms)), exact for any counts."""
    scaled = (n + SMOOTHING).cast("decimal(20,0)") * F.lit(SCALE)
    return F.call_function("div", scaled, (total + SMOOTHING * terms).cast("decimal(20,0)")) + 1


def _skyband(rows: pa.Table, k: int) -> pa.Table:
    """The rows that fewer than ``k`` others dominate."""
    n, lang_n = rows["n"].to_numpy(), rows["lang_n"].to_numpy()
    place = np.empty(len(rows), np.int64)
    place[pc.sort_indices(rows["term"]).to_numpy()] = np.arange(len(rows))
    order = np.lexsort((place, lang_n, -n))  # no row is dominated by a later one
    lang_n, place = lang_n[order], place[order]
    kept = np.zeros(0, np.int64)
    for start in range(0, len(order), STEP):
        here = np.arange(start, min(start + STEP, len(order)))
        above = np.append(kept, here)[:, None]
        over = ((lang_n[above] <= lang_n[here]) & (place[above] < place[here])
                & (above < here)).sum(axis=0)
        kept = np.append(kept, here[over < k])
    return rows.take(pa.array(order[kept]))


def skybands(terms: DataFrame, k: int) -> DataFrame:
    """Each partition's rows without those that ``k`` others of their group in it dominate."""
    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        band = None
        for batch in batches:
            key = [batch[c] for c in ("lang", "source")]
            new = np.flatnonzero(np.logical_or(*(
                pc.not_equal(c[1:], c[:-1]).to_numpy(zero_copy_only=False) for c in key))) + 1
            for start, end in zip([0, *new], [*new, len(batch)]):
                rows = pa.Table.from_batches([batch.slice(start, end - start)])
                if band and all(band[c][0] == rows[c][0] for c in ("lang", "source")):
                    rows = pa.concat_tables([band, rows])
                elif band:
                    yield from band.to_batches()
                band = _skyband(rows, k)
        if band:
            yield from band.to_batches()

    return terms.sortWithinPartitions("lang", "source").mapInArrow(reduce, terms.schema)


def own_terms(terms: DataFrame, top: int) -> DataFrame:
    """(lang, source, item, value, rank): the words a source prefers most, ``top`` at most."""
    preferred = terms.where("p > q").select("lang", "source", "term", "n", "lang_n",
                                            (F.col("p") - F.col("q")).alias("value"))
    merged = skybands(skybands(preferred, top).repartition("lang", "source"), top)
    return _ranked(merged.withColumnRenamed("term", "item")).where(F.col("rank") <= top)


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", "item", "value",
                       F.row_number().over(order).alias("rank"))


def source_distances(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value, rank): how far each other source of the language is.

    Words are dealt into blocks. Within a block, the shares of all sources form
    a matrix, where a source has its least share for a word it lacks.
    """
    cells = groups.groupBy("lang").agg((F.max("terms") * F.count("*")).alias("n"))
    blocks = 1 + (cells.agg(F.max("n")).head()[0] or 0) // CELLS

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by("source")
        sources = right["source"].combine_chunks()
        term = left["term"].combine_chunks().dictionary_encode()
        shares = np.repeat(right["least"].to_numpy()[:, None], len(term.dictionary), axis=1)
        shares[pc.index_in(left["source"].combine_chunks(), value_set=sources).to_numpy(),
               term.indices.to_numpy()] = left["p"].to_numpy()
        a, b = np.triu_indices(len(sources), 1)
        apart = [np.abs(shares[i + 1:] - shares[i]).sum(axis=1) for i in range(len(sources))]
        return pa.table({
            "lang": pa.repeat(right["lang"][0], len(a)) if len(right) else pa.array([], pa.string()),
            "source": sources.take(pa.array(a)), "item": sources.take(pa.array(b)),
            "value": np.concatenate([*apart, np.zeros(0, np.int64)])})

    block = F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block")
    numbers = F.sequence(*[F.lit(n).cast("long") for n in (0, blocks - 1)])
    each = groups.select("lang", "source", "least", F.explode(numbers).alias("block"))
    schema = "lang string, source string, item string, value bigint"
    found = (terms.select("lang", "source", "term", "p", block).groupBy("lang", "block")
             .cogroup(each.groupBy("lang", "block")).applyInArrow(compare, schema)
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    return _ranked(found.union(found.select("lang", F.col("item"), F.col("source"), "value")))


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP
                      ) -> DataFrame:
    """(lang, source, part, item, value, rank) of every source of every language.

    Part 'pair' ranks the other sources by their distance, part 'term' the words
    that the source prefers. Only words in ``least_documents`` documents of the
    language count; without any, all distances are 0. NULL texts, languages and
    sources are read as empty. Other columns of ``docs`` are left out.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    common = stored(common_terms(term_counts(docs), least_documents))
    sizes = common.groupBy("lang", "source").agg(
        F.sum("n").alias("total"), F.count_if("leads").alias("leads"))
    of_lang = Window.partitionBy("lang")
    groups = (docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left")
              .fillna(0, ["total", "leads"]).withColumns({
                  "terms": F.sum("leads").over(of_lang),
                  "lang_total": F.sum("total").over(of_lang)}))
    none = F.lit(0).cast("long")
    groups = stored(groups.withColumn("least", F.when(
        F.col("terms") > 0, share(none, F.col("total"), F.col("terms"))).otherwise(0)))
    terms = common.drop("leads").join(groups, ["lang", "source"]).withColumns({
        "p": share(F.col("n"), F.col("total"), F.col("terms")),
        "q": share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))})
    parts = {"pair": source_distances(terms, groups), "term": own_terms(terms, top)}
    pair, term = (rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
                  for part, rows in parts.items())
    return pair.union(term)
