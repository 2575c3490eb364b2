"""Searches against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from rows import no_documents, odd_documents

from staylens.llm import search
from staylens.llm.search import search_documents


def plain_search(docs, queries, k):
    """``(query_id, rank, doc_id, score)`` from the BM25 formula, for all pairs."""
    counts = {doc_id: Counter(re.findall(r"\w+", text.lower())) for doc_id, text in docs}
    mean = sum(sum(c.values()) for c in counts.values()) / len(counts)
    spread = Counter(word for c in counts.values() for word in c)
    results = []
    for query_id, text in queries:
        scores = {}
        for doc_id, c in counts.items():
            damping = 1.2 * (0.25 + 0.75 * sum(c.values()) / mean)
            scores[doc_id] = sum(
                round(math.log1p((len(docs) - spread[w] + 0.5) / (spread[w] + 0.5)) * c[w] * 2.2 / (c[w] + damping) * 65536)
                for w in set(re.findall(r"\w+", text.lower())) if w in c)
        best = sorted((-score, doc_id) for doc_id, score in scores.items() if score)[:k]
        results += [(query_id, rank, doc_id, -score / 65536) for rank, (score, doc_id) in enumerate(best, 1)]
    return sorted(results)


def invented_texts(seed):
    """Texts of two vocabularies with frequent and rare words, copies and one long text."""
    rng = random.Random(seed)
    words = [[f"{name}{i}" for i in range(400)] for name in "ab"]
    texts = [" ".join(rng.choices(words[i % 2], [1 / (r + 1) for r in range(400)], k=rng.choice([3, 20, 90])))
             for i in range(400)]
    texts += texts[:15] * 4 + [" ".join(texts[:60])]
    return list(enumerate(texts))


@pytest.mark.parametrize("sizes", [(2048, 128, 4_000_000), (50, 7, 300)])
def test_search_equals_scoring_all_documents(spark, monkeypatch, sizes):
    monkeypatch.setattr(search, "INDEX_DOCS", sizes[0])
    monkeypatch.setattr(search, "STEP_QUERIES", sizes[1])
    monkeypatch.setattr(search, "SENT_WORDS", sizes[2])
    monkeypatch.setattr(search, "BLOCK_DOCS", 16)
    docs = invented_texts(sizes[0])
    queries = docs[::11]
    found = search_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                             spark.createDataFrame(queries, "query_id long, text string"), 5)
    assert sorted(map(tuple, found.collect())) == plain_search(docs, queries, 5)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    queries = spark.createDataFrame([(1, "Same WORDS, here!"), (2, None), (3, "..."), (4, "id no"), (None, "one"),
                                     (5, "absent"), (6, "one"), (6, "öl")], "query_id long, text string")
    found = {(r.query_id, r.rank, r.doc_id) for r in search_documents(docs, queries).collect()}
    assert found == {(1, 1, 6), (1, 2, 6), (4, 1, None), (4, 2, 6), (6, 1, 4), (6, 2, 5)}


def test_no_rows(spark):
    queries = spark.createDataFrame([(1, "word")], "query_id long, text string")
    assert search_documents(no_documents(spark), queries).count() == 0
    assert search_documents(odd_documents(spark), queries.limit(0)).count() == 0
