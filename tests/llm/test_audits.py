"""Source divergence, hard negatives and benchmark passages against plain Python versions.

All texts and vectors are made up for these tests.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from featurefold.llm import contamination, divergence, negatives

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
DOCUMENTS = "doc_id bigint, text string, lang string, source string, rank string, block string"
PASSAGE = "one two Three four five six seven eight nine ten eleven twelve"


def words(text: str | None, pattern: str) -> list[str]:
    return re.findall(pattern, (text or "").translate(LOWER))


@pytest.fixture(scope="module")
def docs(spark):
    random = np.random.default_rng(4)
    rows = []
    for i in range(240):
        lang, source = ("en", "fr", None)[i % 3], ("a", "b", "c", None, "é")[i % 5]
        ranks = random.zipf(1.4 + 0.1 * (i % 5), 60) % 40
        text = " ".join(f"W{chr(97 + r % 26)}{'é' * (r // 26)}" for r in ranks)
        rows.append((i, text if i % 50 else None, lang, source, "x", "y"))
    rows += [(900, "", "de", "a", None, None), (900, PASSAGE * 2, "en", "a", None, None),
             (None, "x," + PASSAGE.upper().replace(" ", " -\n"), "en", "a", None, None),
             (902, PASSAGE.replace("six", "six and"), "en", "a", None, None),
             (903, "short item " + PASSAGE[:40], "en", "a", None, None),
             (903, "short item " + PASSAGE[:40], "en", "a", None, None)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(5)


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame(
        [(10, PASSAGE), (9, "two three four five six seven eight nine ten eleven"), (8, None),
         (7, "Short ITEM"), (6, "..."), (5, "never seen")], "item_id int, text string")


def test_source_shares_and_ranks(docs):
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for row in docs.collect():
        found = words(row.text, r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
        counts[row.lang or "", row.source or ""].update(found)
        held[row.lang or ""].update(set(found))
    wanted = set()
    for lang, documents in held.items():
        kept = [term for term, n in documents.items() if n >= 30]

        def shares(n: Counter) -> dict[str, int]:
            total = sum(n[t] for t in kept)
            return {t: 1 + 10 ** 9 * (n[t] + 5) // (total + 5 * len(kept)) for t in kept}

        own = {s: shares(n) for (of, s), n in counts.items() if of == lang}
        whole = shares(sum((n for (of, _), n in counts.items() if of == lang), Counter()))
        for source, share in own.items():
            apart = {o: sum(abs(share[t] - other[t]) for t in kept)
                     for o, other in own.items() if o != source}
            more = {t: share[t] - whole[t] for t in kept
                    if counts[lang, source][t] and share[t] > whole[t]}
            for part, values, top in (("pair", apart, None), ("term", more, 4)):
                ranked = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))[:top]
                wanted |= {(lang, source, part, item, value, i)
                           for i, (item, value) in enumerate(ranked, 1)}
    made = divergence.source_divergence(docs, top=4)
    assert {tuple(row) for row in made.collect()} == wanted
    assert divergence.source_divergence(docs.where("false")).count() == 0


def test_skyband_keeps_what_fewer_than_k_others_dominate(spark):
    random = np.random.default_rng(2)
    rows = [("en", "a", f"t{i}", int(n), int(m), int(n))
            for i, (n, m) in enumerate(random.integers(1, 30, (400, 2)))]
    terms = spark.createDataFrame(rows, "lang string, source string, term string, n bigint, "
                                        "lang_n bigint, value bigint").coalesce(1)
    wanted = {r[2] for r in rows if sum(
        o[3] >= r[3] and o[4] <= r[4] and o[2] < r[2] for o in rows) < 7}
    assert {row.term for row in divergence.skybands(terms, 7).collect()} == wanted


def test_benchmark_windows_like_a_plain_search(docs, items):
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = defaultdict(set)
    for item in items.collect():
        found = words(item.text, pattern)
        for i in range(max(1, len(found) - 9) if found else 0):
            windows[tuple(found[i:i + 10])].add(str(item.item_id))
    wanted = Counter()
    for row in docs.collect():
        found, hit, of = words(row.text, pattern), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(found) - size + 1):
                if ids := windows.get(tuple(found[i:i + size])):
                    hit |= set(range(i, i + size))
                    of |= ids
        wanted[row.doc_id, len(found), len(hit), ",".join(sorted(of))] += 1
    made = contamination.find_passages(docs, items).select(
        "doc_id", "n_words", contamination.covered_words(F.col("found")),
        F.array_join(F.array_sort(F.array_distinct("found.item_id").cast("array<string>")), ","))
    assert Counter(tuple(row) for row in made.collect()) == wanted
    assert contamination.contamination_report(docs.where("false"), items).count() == 0
    none = contamination.contamination_report(docs, items.where("false"))
    assert none.where("contaminated").count() == 0 and none.count() == docs.count()


def test_benchmark_passage_with_an_added_word(docs, items):
    near = contamination.find_passages(docs.where("doc_id = 902"), items, slack=1).head()
    assert {(p.item_id, p.exact) for p in near.found} == {(10, False), (9, False)}


def test_hard_negatives_like_a_full_ranking(spark):
    random = np.random.default_rng(3)
    centres = random.normal(size=(3, 12))
    rows = [(i, i % 3, (centres[i % 3 if i % 4 else 0] + random.normal(size=12) / 3).tolist(), "x")
            for i in range(160)]
    rows += [(161, 0, rows[7][2], "a copy"), (162, 1, rows[7][2], "a copy"), (163, None, [1.0], None),
             (164, 1, None, None), (165, 1, [None] * 12, None), (166, 1, [math.nan] * 12, None),
             (167, 1, [math.inf] * 12, None), (168, 1, [], None), (170, 1, [1.0, 2.0], None),
             (None, 1, rows[0][2], None)]
    table = spark.createDataFrame(
        [*rows, rows[20]], "vec_id bigint, label int, embedding array<double>, size string")
    known = rows[:162]
    vectors = np.array([[math.floor(256 * x) for x in row[2]] for row in known])
    wanted = set()
    for anchor in range(0, 160, 10):
        score = (vectors @ vectors[anchor]).tolist()
        order = sorted(range(len(known)), key=lambda i: (-score[i], known[i][0]))
        alike = [i for i in order if known[i][1] == known[anchor][1] and i != anchor]
        for p in alike[:5]:
            others = [i for i in order if known[i][1] != known[anchor][1]
                      and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            wanted |= {(known[anchor][0], known[p][0], rank, known[i][0], score[p], score[i])
                       for rank, i in enumerate(others[:10], 1)}
    made = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert {tuple(row) for row in made.collect()} == wanted
    assert negatives.hard_negatives(table.where("false"), F.col("vec_id") % 10 == 0).count() == 0


def test_scores_beyond_double_precision_are_exact():
    random = np.random.default_rng(6)
    for size in (1 << 8, 1 << 29):
        a, b = random.integers(-size, size, (5, 8)), random.integers(-size, size, (7, 8))
        wanted = [[sum(int(x) * int(y) for x, y in zip(v, w)) for w in b] for v in a]
        assert negatives.inner_products(a, b).tolist() == wanted


def test_only_scores_that_can_still_be_best_are_ranked(monkeypatch):
    """However many rows a block has, few of an anchor's scores are handled one by one."""
    random = np.random.default_rng(7)
    vectors = random.integers(-256, 256, (20_100, 8))
    table = pa.table({"vec_id": np.arange(20_100), "label": np.zeros(20_100, np.int64),
                      "vector": pa.array(list(vectors))})
    ranked, add = [], negatives.Best.add
    monkeypatch.setattr(negatives.Best, "add", lambda best, group, score, ids: (
        ranked.append(len(group)), add(best, group, score, ids)))
    made = negatives.positives_in_block(table.slice(0, 100), table.slice(100)).to_pydict()
    scores = vectors[:100] @ vectors[100:].T
    assert sorted(made["score"]) == sorted(np.sort(scores, axis=1)[:, -5:].ravel().tolist())
    assert sum(ranked[1:]) < 100 * 20 * len(ranked)
