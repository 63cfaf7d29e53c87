"""Mixing sources to target weights in equal-token blocks.

Every source is cut into shards of bounded size, and the documents of a shard,
in a seeded order, into blocks of equally many words. Sainte-Laguë
apportionment gives whole blocks to sources, and each source's blocks to its
shards, by the highest quotients. A shard then takes all its blocks as often as
its quota allows, and the rest as a run of blocks from a seeded start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurefold.llm.quality import SPACE
from featurefold.session import cut_lineage

BLOCK_WORDS = 64
SHARD_WORDS = 1_000_000


def count_words(text: Column) -> Column:
    """Runs of non-space characters in ``text``; 0 for NULL."""
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    return F.when(F.coalesce(trimmed, F.lit("")) == "", 0).otherwise(
        F.size(F.split(trimmed, SPACE))).cast("long")


def target_sizes(sizes: DataFrame, weights: tuple[float, ...], growth: float,
                 max_repeats: float) -> DataFrame:
    """Each source's total size and its share of ``growth`` times all words.

    Sources in code-point order, NULL last, get ``weights`` in turn. No target
    exceeds ``max_repeats`` times its source; what is cut off is shared again
    by weight. That common level per weight is the highest one found by
    treating the first k sources, by room per weight, as full.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))),
                                           order % len(weights)))
               .withColumn("room", max_repeats * F.col("source_size"))
               .withColumn("total", growth * F.sum("source_size").over(everything)))
    fuller = (Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, -1))
    full_before = F.coalesce(F.sum("room").over(fuller), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(
        F.sum("weight").over(fuller), F.lit(0.0))
    return (sources.withColumn("level", (F.col("total") - full_before) / weight_left)
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size",
                    F.least("room", F.col("level") * F.col("weight")).alias("target")))


def apportion(parties: DataFrame, within: list[str], party: str, votes: str,
              seats: str) -> DataFrame:
    """Sainte-Laguë: adds ``quota``, each party's share of whole ``seats``.

    ``seats`` is the same for all parties of a group. Seats that any outcome
    must give are computed directly, so only about two quotients per party
    are ranked.
    """
    group = Window.partitionBy(*within)
    half = F.count(F.lit(1)).over(group) / 2
    per_seat = F.when(F.sum(votes).over(group) > 0, F.col(votes) / F.sum(votes).over(group)
                      ).otherwise(0.0)
    sure = F.greatest(F.lit(0), F.floor(per_seat * (F.col(seats) - half) + 0.4999999))
    most = F.ceil(per_seat * (F.col(seats) + half) + 0.5)
    bounded = (parties.withColumn("_sure", sure).withColumn("_most", F.greatest(most, sure))
               .withColumn("_open", F.col(seats) - F.sum("_sure").over(group)))
    by_quotient = group.orderBy((F.col(votes) / (2 * F.col("_seat") + 1)).desc(), party, "_seat")
    won = F.sum(F.when(F.col("_rank") <= F.col("_open"), 1).otherwise(0))
    kept = [F.first(c).alias(c) for c in parties.columns if c not in (*within, party)]
    return (bounded.withColumn("_seat", F.explode(F.sequence("_sure", "_most")))
            .withColumn("_rank", F.row_number().over(by_quotient))
            .groupBy(*within, party)
            .agg(*kept, (F.first("_sure") + won).alias("quota")))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), growth: float = 1.5,
                max_repeats: int = 2, seed: int = 17) -> DataFrame:
    """Adds to every row how many of its words the mix takes.

    ``docs`` needs doc_id, source and size (words); its other columns are kept,
    and those named like an added one are replaced. Added: source_size, target
    (the source's) and taken, at most ``max_repeats`` times size. The mix holds
    ``growth`` times all words, shared by ``target_sizes``. Reruns agree; equal
    rows are interchangeable. Rows with a NULL source form a source of their
    own. A row of size 0 is taken 0 times.
    """
    names = docs.drop("source_size", "target", "taken").columns
    docs = docs.select("doc_id", "source", "size", F.struct(*names).alias("row"))
    sources = cut_lineage(target_sizes(docs.select("source", "size"), weights, growth, max_repeats)
                          .withColumn("shards", F.ceil(F.greatest(
                              F.lit(1), F.col("source_size")) / SHARD_WORDS)))
    order = F.xxhash64(F.lit(seed), F.col("doc_id"))
    placed = (docs.withColumnRenamed("source", "_source")
              .join(sources, F.col("_source").eqNullSafe(F.col("source"))).drop("_source")
              .withColumn("shard", F.pmod(F.xxhash64(order), "shards")))
    keys = ["source", "shard"]
    shards = (placed.groupBy(*keys).agg(
        F.sum("size").alias("words"),
        (F.first("target") / F.greatest(F.lit(1), F.first("source_size"))).alias("rate"))
        .withColumn("blocks", F.greatest(F.lit(1), F.round(F.col("words") / BLOCK_WORDS)))
        .withColumn("share", F.col("rate") * F.col("blocks")))
    by_source = (shards.groupBy("source").agg(F.sum("share").alias("votes"))
                 .withColumn("all", F.lit(1))
                 .withColumn("seats", F.round(F.sum("votes").over(Window.partitionBy("all")))))
    source_quota = apportion(by_source, ["all"], "source", "votes", "seats")
    quotas = apportion(
        shards.withColumnRenamed("source", "_source").join(
            source_quota.select("source", F.col("quota").alias("source_quota")),
            F.col("_source").eqNullSafe(F.col("source"))).drop("_source"),
        ["source"], "shard", "share", "source_quota")
    cut = lambda block: F.floor(block * F.col("words") / F.col("blocks"))
    quotas = (quotas
              .withColumn("quota", F.least("quota", max_repeats * F.col("blocks")))
              .withColumn("rounds", F.floor(F.col("quota") / F.col("blocks")))
              .withColumn("rest", F.col("quota") % F.col("blocks"))
              .withColumn("start", F.pmod(F.xxhash64(F.lit(seed), *keys), F.col("blocks")))
              .withColumn("stop", F.col("start") + F.col("rest"))
              .select(F.col("source").alias("_source"), F.col("shard").alias("_shard"), "rounds",
                      cut(F.col("start")).alias("a"),
                      cut(F.least("stop", "blocks")).alias("b"),
                      cut(F.greatest(F.lit(0), F.col("stop") - F.col("blocks"))).alias("c")))
    end = F.sum("size").over(Window.partitionBy(*keys).orderBy(order, "doc_id", "size")
                             .rowsBetween(Window.unboundedPreceding, 0))
    covered = lambda a, b: F.greatest(F.lit(0), F.least(F.col("_end"), b) - F.greatest(
        F.col("_end") - F.col("size"), a))
    taken = (F.col("rounds") * F.col("size") + covered(F.col("a"), F.col("b"))
             + covered(F.lit(0), F.col("c")))
    return (placed.withColumn("_end", end)
            .join(quotas, F.col("source").eqNullSafe(F.col("_source"))
                  & (F.col("shard") == F.col("_shard")))
            .select("row.*", "source_size", "target", taken.cast("long").alias("taken")))


def mixture_report(docs: DataFrame) -> DataFrame:
    """Per document: its words, its source's words and target, and the words taken."""
    sizes = cut_lineage(docs.select("doc_id", "source", count_words(F.col("text")).alias("size")))
    return mix_sources(sizes).select("doc_id", "size", "source_size", "target", "taken")
