"""Toxicity scores from subword embeddings.

A word is the average of vectors of its character n-grams, a passage of a few
words the average of its words, and a linear softmax over that average says how
toxic the passage is. Vectors and softmax are trained jointly in numpy, so an
unseen misspelling shares most n-gram vectors with the word it hides. A text is
as toxic as its worst passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurefold.llm.langid import held_out

BUCKETS = 1 << 17
SIZE = 12
PASSAGE_WORDS = 6
SAMPLE_PER_CLASS = 2_000
SAMPLE_CHARS = 20_000
EPOCHS = 20
STEP = 30.0
DECAY = 0.9
CACHED_WORDS = 500_000


def ngrams(word: str) -> list[int]:
    """Buckets of the word and of its n-grams of three to five characters."""
    marked = f"<{word}>".encode("utf-8", "replace")
    found = {crc32(marked)}
    for n in (3, 4, 5):
        found.update(crc32(marked[i:i + n]) for i in range(len(marked) - n + 1))
    return [x % BUCKETS for x in found]


def train(texts: list[str], toxic: list[int], seed: int = 5) -> np.ndarray:
    """The log-odds that each n-gram bucket adds; the last number is the bias.

    Each step takes the passages of all texts that look most toxic: one of a
    toxic text, several of a clean one, so that the few words that make a text
    toxic are found without marks inside the text.
    """
    random = np.random.default_rng(seed)
    index: dict[str, int] = {}
    words = [[index.setdefault(w, len(index)) for w in text.lower().split()] or [0]
             for text in texts]
    index = index or {"": 0}
    grams = [ngrams(w) for w in index]
    sizes = np.array(list(map(len, grams)))
    flat, starts = np.concatenate(grams), np.concatenate([[0], np.cumsum(sizes)[:-1]])
    stream = np.concatenate(words)
    lengths = np.array(list(map(len, words)))
    label = np.array(toxic)
    firsts, owner = [], []
    at = 0
    for text, n in enumerate(lengths):
        here = np.arange(at, at + n, PASSAGE_WORDS)
        firsts.append(here)
        owner.append(np.full(len(here), text))
        at += n
    firsts, owner = np.concatenate(firsts), np.concatenate(owner)
    ends = np.append(firsts[1:], len(stream))
    embedding = random.normal(0, 0.1, (BUCKETS, SIZE))
    output, bias = random.normal(0, 0.1, (SIZE, 2)), np.zeros(2)
    squares = np.full((SIZE, 2), 1e-6), np.full(2, 1e-6)
    for _ in range(EPOCHS):
        embedding *= DECAY  # forgets n-grams that only single texts support
        odds = embedding @ (output[:, 1] - output[:, 0])
        word_odds = np.add.reduceat(odds[flat], starts) / sizes
        passage = np.add.reduceat(word_odds[stream], firsts) / (ends - firsts)
        order = np.lexsort((-passage, owner))
        rank = np.arange(len(order)) - np.searchsorted(owner[order], owner[order])
        chosen = random.permutation(order[rank < np.where(label[owner[order]] == 1, 1, 3)])
        for batch in np.array_split(chosen, max(1, len(chosen) // 256)):
            used = [stream[firsts[p]:ends[p]] for p in batch]
            of = np.repeat(np.arange(len(batch)), list(map(len, used)))
            used = np.concatenate(used)
            share = 1.0 / (np.bincount(of)[of] * sizes[used])
            rows = np.concatenate([flat[starts[w]:starts[w] + sizes[w]] for w in used])
            row_of, row_share = np.repeat(of, sizes[used]), np.repeat(share, sizes[used])
            hidden = np.zeros((len(batch), SIZE))
            np.add.at(hidden, row_of, embedding[rows] * row_share[:, None])
            logits = hidden @ output + bias
            error = np.exp(logits - logits.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(batch)), label[owner[batch]]] -= 1
            into = error @ output.T
            gradient = into[row_of] * row_share[:, None]
            np.add.at(embedding, rows, -STEP * gradient)
            for value, slope, past in ((output, hidden.T @ error, squares[0]),
                                       (bias, error.sum(axis=0), squares[1])):
                past += slope ** 2
                value -= 0.1 * slope / np.sqrt(past)
    return np.append(embedding @ (output[:, 1] - output[:, 0]), bias[1] - bias[0])


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> np.ndarray | None:
    """Learns from labelled rows that aren't held out; None without both classes.

    Takes about SAMPLE_PER_CLASS documents of each class, chosen by a hash of
    their ids, so that only their texts leave the scan. Of a longer text,
    SAMPLE_CHARS characters from a hashed place on count. Of several texts with
    one id, the first in order counts.
    """
    known = (labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
             .where(~held_out(F.col("doc_id"))))
    counts = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return None
    share = F.create_map(*[F.lit(x) for toxic, n in sorted(counts.items())
                           for x in (toxic, min(1.0, SAMPLE_PER_CLASS / n))])
    place = F.xxhash64("doc_id")
    chosen = known.where(F.pmod(place, F.lit(1 << 20)) / float(1 << 20) < share[F.col("toxic")])
    start = F.pmod(place, F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1) + 1
    # The sample's size is fixed, so its ids can be broadcast.
    sample = (docs.select("doc_id", "text").where("text is not null")
              .join(F.broadcast(chosen), "doc_id")
              .select("doc_id", "toxic", F.substring("text", start.cast("int"), F.lit(SAMPLE_CHARS))
                      .alias("text"))
              .groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
              .orderBy("doc_id").collect())
    if len({r.toxic for r in sample}) < 2:
        return None
    return train([r.text for r in sample], [int(r.toxic) for r in sample])


def score_texts(docs: DataFrame, model: np.ndarray | None) -> DataFrame:
    """Adds ``score``, 0 to 1, to ``docs``; an existing column is replaced.

    The whole text counts. A NULL or empty text scores 0, and so does every
    text where there was nothing to learn from.
    """
    kept = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        odds = shared.value
        known: dict[str, float] = {}

        def worst(text: str | None) -> float:
            words = (text or "").lower().split()
            if odds is None or not words:
                return 0.0
            for word in words:
                if word not in known:
                    known[word] = odds[ngrams(word)].mean()
            each = np.fromiter(map(known.__getitem__, words), float, len(words))
            if len(known) > CACHED_WORDS:
                known.clear()
            # Passages start at every half passage, so none is cut in two everywhere.
            found = []
            for first in (0, PASSAGE_WORDS // 2):
                part = each[first:]
                if len(part):
                    starts = np.arange(0, len(part), PASSAGE_WORDS)
                    n = np.minimum(PASSAGE_WORDS, len(part) - starts)
                    found.append((np.add.reduceat(part, starts) / np.maximum(n, 3)).max())
            return 1.0 / (1.0 + np.exp(-np.clip(max(found) + odds[-1], -30, 30)))

        for frame in frames:
            frame["score"] = [worst(text) for text in frame["text"]]
            yield frame

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInPandas(score, f"{schema}, score double")


def toxicity_report(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Learns from the rows that aren't held out and scores every document."""
    scored = score_texts(docs.select("doc_id", "text"), fit_toxicity(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
