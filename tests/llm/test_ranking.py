"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from rows import no_documents, odd_documents

from staylens.llm import ranking
from staylens.llm.ranking import rank_documents


def terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def plain_ranking(docs, queries, k):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)]
    total, n_docs = sum(sum(c.values()) for _, c in counts), len(counts)
    spread = Counter(term for _, c in counts for term in c)
    found = []
    for query_id, text in queries:
        scored = []
        for doc_id, c in counts:
            m = 100 - 75 + 75 * sum(c.values()) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * spread[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if c[t])
            if score > 0:
                scored.append((-score, doc_id))
        found += [(query_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(found)


def invented_texts(seed):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)] + ["Été", "été", "X1", "x1"]
    texts = [" ".join(rng.choices(words, [1 / (r + 1) for r in range(304)], k=rng.choice([1, 5, 40, 90]))) for _ in range(500)]
    texts += texts[:20] * 3 + ["...", "", " ".join(texts[:50]), "same same-same"]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("sizes", [(4096, 32), (60, 1), (33, 1000)])
def test_ranking_equals_scoring_all_documents(spark, monkeypatch, sizes):
    monkeypatch.setattr(ranking, "INDEX_DOCS", sizes[0])
    monkeypatch.setattr(ranking, "STEP_INTERVALS", sizes[1])
    docs = invented_texts(sizes[0])
    queries = docs[::29] + [(1000, "w1 w1 W2 absent, été"), (1001, "absent"), (1002, None)]
    found = rank_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                           spark.createDataFrame(queries, "query_id long, text string"), 7)
    assert sorted(map(tuple, found.collect())) == plain_ranking(docs, queries, 7)


def test_odd_rows(spark):
    queries = spark.createDataFrame([(1, "Same WORDS, here!"), (1, "Same WORDS, here!"), (2, None), (3, "..."), (4, "id no"),
                                     (None, "one"), (6, "one"), (7, "ÖL öl")], "query_id long, text string")
    found = {(r.query_id, r.rank, r.doc_id) for r in rank_documents(odd_documents(spark), queries).collect()}
    assert found == {(1, 1, 6), (1, 2, 6), (4, 1, None), (4, 2, 6), (6, 1, 4)} | {(7, 1, 5)}


def test_no_rows(spark):
    queries = spark.createDataFrame([(1, "word")], "query_id long, text string")
    assert rank_documents(no_documents(spark), queries).count() == 0
    assert rank_documents(odd_documents(spark), queries.limit(0)).count() == 0
