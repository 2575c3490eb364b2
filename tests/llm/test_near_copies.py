"""Near copies against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest
from rows import no_documents, odd_documents

from staylens.llm import near_copies
from staylens.llm.near_copies import choose_bands, keep_one_of_each, near_copy_classes


def plain_runs(text):
    words = re.findall(r"\w+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_classes(rows):
    """``doc_id -> (class, links)`` by comparing all pairs of distinct sets."""
    sets = {doc_id: plain_runs(text) for doc_id, text in rows}
    near = {a: {b for b in sets if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])} for a in sets}
    classes = {}
    for doc_id in sorted(sets):
        reached, todo = {doc_id}, [doc_id]
        while todo:
            new = near[todo.pop()] - reached
            reached |= new
            todo += new
        links = {frozenset(sets[b]) for b in near[doc_id]} - {frozenset(sets[doc_id])}
        classes[doc_id] = (min(reached), len(links))
    return classes


def edited_texts(seed: int):
    """Invented texts with copies, near copies of growing distance and a shared passage."""
    rng = random.Random(seed)
    vocabulary = [f"word{i}" for i in range(900)]
    passage = " ".join(rng.choices(vocabulary, k=40))
    rows = []
    for group in range(30):
        words = rng.choices(vocabulary, k=rng.choice([3, 30, 120]))
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(words)
            for _ in range(rng.choice([0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            text = " ".join(copy) + (" " + passage if group % 5 == 0 else "")
            rows.append((len(rows), text.upper() if rng.random() < 0.1 else text))
    return rows


@pytest.mark.parametrize("block,runs", [(512, 1 << 20), (4, 1 << 20), (512, 100)])
def test_classes_and_links_equal_those_of_all_pairs(spark, monkeypatch, block, runs):
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", block)
    monkeypatch.setattr(near_copies, "BLOCK_RUNS", runs)
    rows = edited_texts(block)
    found = near_copy_classes(spark.createDataFrame(rows, "doc_id long, text string"), recall=0.99999).collect()
    assert {row.doc_id: (row.class_id, row.n_links) for row in found} == plain_classes(rows)


def test_bands_reach_the_recall():
    for similarity, recall in [(0.8, 0.999), (0.9, 0.99), (0.5, 0.9)]:
        bands, rows = choose_bands(similarity, recall)
        assert 1 - (1 - similarity ** rows) ** bands >= recall and bands * rows <= 128


def test_odd_rows(spark):
    rows = near_copy_classes(odd_documents(spark)).collect()
    assert len(rows) == 10
    by_id = {(row.doc_id, row.n_copies, row.class_id, row.n_links) for row in rows}
    assert {(1, 1, 1, 0), (2, 1, 2, 0), (6, 2, 6, 0), (None, 1, None, 0)} <= by_id
    assert near_copy_classes(no_documents(spark)).collect() == []


def test_one_of_each_class_stays(spark):
    docs = odd_documents(spark)
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((row.doc_id or 0, row.text or "") for row in kept.collect()) == sorted(
        (row.doc_id or 0, row.text or "") for row in docs.distinct().collect())
    rows = edited_texts(3)
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(row.doc_id for row in kept) == sorted({group for group, _ in plain_classes(rows).values()})
    assert keep_one_of_each(no_documents(spark)).collect() == []


def test_copies_of_texts_made_of_signs_are_one_class(spark):
    texts = ["\U0001f600 \U0001f680", "\U0001f600 \U0001f680", "\u2500\u2502", "\u2500\u2502", "...", "...", "", None]
    kept = keep_one_of_each(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert sorted(row.doc_id for row in kept.collect()) == [0, 2, 4, 5, 6, 7]


def test_recall_just_above_the_similarity(spark):
    """There a missed link is likeliest; the default recall is 0.999."""
    rng, rows = random.Random(8), []
    for pair in range(2000):
        words = [f"w{rng.randrange(10 ** 6)}" for _ in range(95)]
        other = list(words)
        for place in (20, 60):  # 10 of 91 runs differ: 81 / 101 = 0.802
            other[place] = "changed"
        rows += [(2 * pair, " ".join(words)), (2 * pair + 1, " ".join(other))]
    found = near_copy_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.where("n_links = 1 AND class_id = doc_id - doc_id % 2").count() / len(rows) > 0.996


def test_very_long_texts_are_compared_whole(spark):
    words = [f"w{i}" for i in range(300_000)]
    rows = [(1, " ".join(words)), (2, " ".join([*words, "one", "more"])), (3, " ".join(words[:200_000])), (4, "x" * 3_000_000)]
    found = near_copy_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(row.doc_id, row.class_id, row.n_links) for row in found} == {(1, 1, 1), (2, 1, 1), (3, 3, 0), (4, 4, 0)}
