"""Shared passages against a table of all word sequences."""

from __future__ import annotations

import random

import numpy as np
import pytest
from rows import no_documents, odd_documents

from staylens.llm import recompression
from staylens.llm.recompression import remove_shared_passages, settled_names


def plain_removal(rows, width):
    first, results = {}, []
    for doc_id, text in rows:
        words = text.encode().split()
        for at in range(len(words) - width + 1):
            sequence = tuple(words[at:at + width])
            first[sequence] = min(doc_id, first.get(sequence, doc_id))
    for doc_id, text in rows:
        words = text.encode().split()
        gone = [False] * len(words)
        for at in range(len(words) - width + 1):
            if first[tuple(words[at:at + width])] < doc_id:
                gone[at:at + width] = [True] * width
        results.append((doc_id, len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode()))
    return sorted(results)


def invented_texts(seed):
    """Texts sharing passages of many lengths, with copies, edits and periodic runs."""
    rng = random.Random(seed)

    def words(n):
        return rng.choices(["a", "b", "Ça", "x,", "y"] + [f"w{i}" for i in range(60)], k=n)

    passages = [words(rng.choice([20, 49, 50, 51, 75, 200])) for _ in range(10)]
    texts = []
    for _ in range(90):
        parts = [words(rng.randrange(40)) for _ in range(3)] + rng.choices(passages, k=2)
        rng.shuffle(parts)
        texts.append(sum(parts, []))
    texts += [texts[3], texts[4], texts[5][:70] + ["NEW"] + texts[5][70:], ["z"] * 150, ["q"] + ["z"] * 60, ["a", "b"] * 80,
              ["b", "a"] * 30, [], ["short"], passages[0] * 3, sum(texts[:30], [])]
    rng.shuffle(texts)
    return [(i, rng.choice([" ", "\n", " \t "]).join(text)) for i, text in enumerate(texts)]


@pytest.mark.parametrize("block, width", [(1 << 18, 50), (300, 50), (1 << 18, 20)])
def test_removal_equals_looking_up_every_sequence(spark, monkeypatch, block, width):
    monkeypatch.setattr(recompression, "BLOCK_WORDS", block)
    rows = invented_texts(block + width)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert sorted(map(tuple, remove_shared_passages(docs, width).collect())) == plain_removal(rows, width)


def test_equal_windows_have_equal_names():
    rng = np.random.default_rng(1)
    passage = rng.integers(1, 40, 90).astype(np.uint64)
    found = []
    for before, after in ((3, 200), (150, 0), (0, 31)):
        words = np.concatenate([rng.integers(1, 40, before), passage, rng.integers(1, 40, after)]).astype(np.uint64)
        low, high = settled_names(words, 50)
        places = np.arange(before, before + 41)
        assert (low[places] >= places).all() and (high[places] <= places + 50).all()
        found.append((low[places] - before, high[places] - before))
    assert all((a == b).all() for other in found[1:] for a, b in zip(found[0], other))


def test_odd_rows(spark):
    rows = {(r.doc_id, r.n_words, r.n_removed) for r in remove_shared_passages(odd_documents(spark)).collect()}
    assert rows == {(1, 0, 0), (2, 0, 0), (3, 0, 0), (4, 1, 0), (5, 5, 0), (6, 90, 0), (6, 6, 0), (None, 2, 0), (None, 0, 0)}
    assert remove_shared_passages(no_documents(spark)).collect() == []
