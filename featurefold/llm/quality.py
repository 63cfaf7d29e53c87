r"""Quality rules: cleans texts line by line, then rejects what lost too much.

Words are runs of ``[^\x20\x09-\x0D]``. A line fails when it looks like
navigation, boilerplate or noise. A document is rejected when its base counts
fail (too short, or mostly repeated three-word windows) or when failed lines
held more than half of its words.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
MAX_LOST_SHARE = 0.5

# Phrases of page furniture, in lower case.
BOILERPLATE = ("all rights reserved", "cookie policy", "privacy policy", "terms of use",
               "enable javascript", "click here")


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, SPACE), lambda w: w != "")


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), use)[0]


def _matches(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that occur twice or more.

    Sorts (window hash, position) pairs, keeps the positions with an equal
    neighbour, and adds up the words that they cover; nothing leaves the row.
    Up to 65,536 words, hash and position share one long, which sorts fast.
    """
    def windows(words: Column, of) -> Column:
        starts = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
        return F.sort_array(F.transform(starts, lambda word, i: of(
            F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)), i)))

    def covered(at: Column) -> Column:
        return F.aggregate(F.transform(at, lambda i, k: F.least(
            F.lit(3), F.coalesce(F.get(at, k + 1) - i, F.lit(3)))),
            F.lit(0), lambda total, gap: total + gap)

    def count(found: Column, hash_of, position_of) -> Column:
        twice = F.filter(found, lambda x, k: (hash_of(F.get(found, k - 1)) == hash_of(x))
                         | (hash_of(F.get(found, k + 1)) == hash_of(x)))
        return _let(F.sort_array(F.transform(twice, position_of)), covered)

    packed = lambda h, i: h.bitwiseAND(F.lit(-65536)).bitwiseOR(i.cast("long"))
    paired = lambda h, i: F.struct(h.alias("h"), i.alias("i"))
    return _let(words, lambda w: F.when(
        F.size(w) <= 65536,
        _let(windows(w, packed), lambda found: count(
            found, lambda x: F.shiftright(x, 16), lambda x: x.bitwiseAND(F.lit(65535)).cast("int")))
    ).otherwise(
        _let(windows(w, paired), lambda found: count(found, lambda x: x["h"], lambda x: x["i"]))))


def _has_any(text: Column, parts) -> Column:
    return reduce(lambda a, b: a | b, (F.contains(text, F.lit(part)) for part in parts))


def line_fails(line: Column) -> Column:
    """Navigation, boilerplate and punctuation rules for one line.

    Navigation: link separators make up a tenth of the words, two at least.
    Boilerplate: a known phrase. Punctuation: symbols or exclamation marks make
    up half the words, three at least. Lines without words pass.
    """
    n = F.size(F.split(F.btrim(line), SPACE))
    return ((_matches(line, r"[|›»•]") >= F.greatest(F.lit(2), n * 0.1))
            | _has_any(F.lower(line), BOILERPLATE)
            | (_matches(line, r"[#*$%&<>!]") >= F.greatest(F.lit(3), n * 0.5)))


def clean_documents(docs: DataFrame) -> DataFrame:
    """Adds the base counts, the cleaned text and the verdict to ``docs``.

    Added columns: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, clean_text (failed lines removed) and kept. A NULL or empty
    text has no words and is rejected. Repeated rows are judged alike; columns
    of ``docs`` with an added column's name are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    counted = (docs
               .withColumn("_words", words_of(text))
               .withColumn("n_words", F.size("_words").cast("long"))
               .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
               .withColumn("n_symbols", _matches(text, r"[#*$%&|<>]").cast("long"))
               .withColumn("n_dup_lines", _let(
                   F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
                   lambda said: F.size(said) - F.size(F.array_distinct(said))).cast("long"))
               .withColumn("n_repeat_words", repeated_words(F.col("_words")).cast("long")))
    judged = F.transform(F.split(text, "\n"), lambda line: F.struct(
        line.alias("line"), line_fails(line).alias("failed")))

    def parted(lines: Column) -> Column:
        join = lambda those: F.array_join(F.transform(those, lambda x: x["line"]), "\n")
        return F.struct(join(F.filter(lines, lambda x: ~x["failed"])).alias("clean"),
                        join(F.filter(lines, lambda x: x["failed"])).alias("lost"))

    # No line can fail in a text without any of these.
    suspect = ((F.col("n_symbols") > 0) | _has_any(text, "!›»•")
               | _let(F.lower(text), lambda low: _has_any(low, BOILERPLATE)))
    parts = F.when(suspect, _let(judged, parted)).otherwise(
        F.struct(text.alias("clean"), F.lit("").alias("lost")))
    base_failed = ((F.col("n_words") < MIN_WORDS)
                   | (F.col("n_repeat_words") > MAX_REPEATED_SHARE * F.col("n_words")))
    return (counted
            .withColumn("_parts", parts)
            .withColumn("clean_text", F.col("_parts.clean"))
            .withColumn("base_failed", base_failed)
            .withColumn("kept", ~F.col("base_failed") & (
                F.size(words_of(F.col("_parts.lost"))) <= MAX_LOST_SHARE * F.col("n_words")))
            .drop("_words", "_parts"))


def quality_report(docs: DataFrame) -> DataFrame:
    """The base counts and the verdict of every document."""
    return clean_documents(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")
