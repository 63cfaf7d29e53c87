"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. Three letters in a row are bound
into one vector by multiplying their vectors, each shifted by its place; a
text's profile is the sum of its bound vectors, and a language's prototype the
sum over its texts. A text gets the language whose prototype has the highest
cosine with its profile.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurefold.llm.batches import add_from_text

DIMENSIONS = 2048
SAMPLE_PER_LANGUAGE = 5_000
CHUNK = 200
BLOCK = 4096


def held_out(doc_id: Column) -> Column:
    """True for the quarter of the ids that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Code point -> itself for letters, 0 for the rest."""
    return np.fromiter((i if unicodedata.category(chr(i))[0] == "L" else 0
                        for i in range(sys.maxunicode + 1)), np.int64, sys.maxunicode + 1)


@lru_cache(maxsize=100_000)
def _letter_vector(point: int) -> np.ndarray:
    return np.random.default_rng([11, point]).integers(0, 2, DIMENSIONS, np.int8) * 2 - 1


def trigrams(text: str | None) -> np.ndarray:
    """The packed three-letter windows of a text; runs of other characters are one blank."""
    points = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "replace"), np.uint32)
    points = _letters()[points]
    points = points[(points != 0) | np.append(True, points[:-1] != 0)]
    found = points[:-2] << 42 | points[1:-1] << 21 | points[2:]
    return found[points[1:-1] != 0]


def bound_vectors(grams: np.ndarray) -> np.ndarray:
    """One row per packed trigram: the product of its shifted letter vectors."""
    bound = np.ones((len(grams), DIMENSIONS), np.int8)
    for place, shift in enumerate((42, 21, 0)):
        points, which = np.unique(grams >> shift & 0x1FFFFF, return_inverse=True)
        bound *= np.stack([np.roll(_letter_vector(int(p)), place) for p in points])[which]
    return bound


def _blocks(size: int) -> list[slice]:
    """Slices that keep the bound vectors of many trigrams within bounded memory."""
    return [slice(start, start + BLOCK) for start in range(0, size, BLOCK)]


def _counted(texts: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct trigrams of some texts, and for every occurrence its text and trigram."""
    found = [trigrams(text) for text in texts]
    grams, which = np.unique(np.concatenate(found), return_inverse=True)
    return grams, np.repeat(np.arange(len(found)), list(map(len, found))), which


def fit_profiles(docs: DataFrame) -> dict[str, np.ndarray]:
    """Language -> prototype, from text and lang of rows that aren't held out.

    Uses about SAMPLE_PER_LANGUAGE texts of each language, chosen by a hash.
    Each task bundles its texts; only the sums reach the Spark driver.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()
                       & ~held_out(F.col("doc_id")))
    counts = {r.lang: r["count"] for r in known.groupBy("lang").count().toLocalIterator()}
    if not counts:
        return {}
    share = F.create_map(*[F.lit(x) for lang, n in counts.items()
                           for x in (lang, min(1.0, SAMPLE_PER_LANGUAGE / n))])
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
                         < share[F.col("lang")])

    def bundle(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for frame in frames:
            for start in range(0, len(frame), CHUNK):
                for lang, texts in frame[start:start + CHUNK].groupby("lang")["text"]:
                    grams, _, which = _counted(list(texts))
                    if len(grams):
                        times = np.bincount(which, minlength=len(grams)).astype(np.float32)
                        for block in _blocks(len(grams)):
                            sums[lang] = sums.get(lang, 0) + (
                                times[block] @ bound_vectors(grams[block])).astype(float)
        if sums:
            yield pd.DataFrame({"lang": list(sums), "profile": list(sums.values())})

    parts = chosen.select("lang", "text").mapInPandas(bundle, "lang string, profile array<double>")
    summed = (parts.select("lang", F.posexplode("profile")).groupBy("lang", "pos")
              .agg(F.sum("col").alias("x")).groupBy("lang")
              .agg(F.array_sort(F.collect_list(F.struct("pos", "x"))).alias("p"))
              .select("lang", "p.x"))
    return {r.lang: np.array(r.x) for r in summed.toLocalIterator()}


def identify(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """Adds lang_pred and score to ``docs``; columns of these names are replaced.

    The length of a text's own profile is the same for all languages, so it is
    left out: score is the best language's share of the positive similarities.
    A text that is NULL or has no letter gets ``und`` and score 0.
    """
    names = np.array([*sorted(profiles), "und"])
    unit = np.stack([profiles[x] / max(np.linalg.norm(profiles[x]), 1e-9) for x in names[:-1]]
                    ) if profiles else np.zeros((1, DIMENSIONS))
    unit = (unit - unit.mean(axis=0) * (len(unit) > 1)).astype(np.float32)
    unit /= np.maximum(np.linalg.norm(unit, axis=1, keepdims=True), 1e-9)

    def score(texts: list) -> tuple[list, list]:
        found, scores = [], []
        for start in range(0, len(texts), CHUNK):
            part = texts[start:start + CHUNK]
            grams, text, which = _counted(part)
            near = np.zeros((len(grams), len(unit)), np.float32)
            for block in _blocks(len(grams)):
                near[block] = bound_vectors(grams[block]) @ unit.T
            alike = np.stack([np.bincount(text, near[which, i], len(part))
                              for i in range(len(unit))], axis=1)
            has = np.bincount(text, minlength=len(part)) > 0
            alike = np.maximum(alike, 0)
            share = alike.max(axis=1) / np.maximum(alike.sum(axis=1), 1e-9)
            found += np.where(has & bool(profiles), names[alike.argmax(axis=1)], "und").tolist()
            scores += np.where(has, share, 0.0).tolist()
        return found, scores

    return add_from_text(docs, score, lang_pred="string", score="double")


def language_report(docs: DataFrame) -> DataFrame:
    """Learns from the rows that aren't held out and predicts every row's language."""
    found = identify(docs.select("doc_id", "text"), fit_profiles(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
