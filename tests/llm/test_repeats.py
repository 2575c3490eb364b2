"""Repeated strings against a table of all 100-byte strings."""

from __future__ import annotations

import random

import numpy as np
import pytest
from rows import no_documents, odd_documents

from staylens.llm import repeats
from staylens.llm.repeats import later_occurrences, remove_repeats


def plain_removal(rows):
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` by looking up every string in turn."""
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        data = text.encode()
        removed = bytearray(len(data))
        for at in range(len(data) - 99):
            string = data[at:at + 100]
            if string in seen:
                removed[at:at + 100] = b"\1" * 100
            seen.add(string)
        spans = sum(1 for i, flag in enumerate(removed) if flag and not (i and removed[i - 1]))
        results.append((doc_id, len(data), sum(removed), spans, bytes(b for b, gone in zip(data, removed) if not gone)))
    return results


def invented_texts(seed):
    """Texts that share passages of many lengths, with copies, edits and periodic runs."""
    rng = random.Random(seed)
    passages = ["".join(rng.choices("abcdé ", k=rng.choice([60, 99, 100, 101, 150, 400]))) for _ in range(8)]
    texts = []
    for _ in range(60):
        parts = ["".join(rng.choices("abcdé ", k=rng.randrange(80))) for _ in range(4)] + rng.choices(passages, k=3)
        rng.shuffle(parts)
        texts.append("".join(parts))
    texts += [texts[3], texts[4][:200] + "X" + texts[4][200:], "z" * 350, "y" + "z" * 120, "ab" * 200, "", "short"]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("block", [1 << 20, 300])
def test_removal_equals_looking_up_every_string(spark, monkeypatch, block):
    monkeypatch.setattr(repeats, "SORT_BLOCK", block)
    monkeypatch.setattr(repeats, "TEXT_BLOCK", block)
    rows = invented_texts(block)
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == plain_removal(rows)


def test_suffixes_are_compared_on_exactly_their_first_100_bytes():
    rng = np.random.default_rng(2)
    text = rng.integers(97, 99, 4000).astype(np.uint8)
    for at in range(500, 3800, 97):  # copies of the first bytes that differ after 99, 100 or 101 of them
        text[at:at + 99 + at % 3] = text[:99 + at % 3]
    suffixes = np.arange(len(text) - 99)
    seen, want = set(), []
    for at in suffixes:
        string = text[at:at + 100].tobytes()
        want.append(string in seen)
        seen.add(string)
    assert later_occurrences(text, suffixes).tolist() == want


def test_odd_rows(spark):
    rows = {(r.doc_id, r.n_bytes, r.n_removed, r.n_spans) for r in remove_repeats(odd_documents(spark)).collect()}
    assert rows == {(1, 0, 0, 0), (2, 0, 0, 0), (3, 4, 0, 0), (4, 3, 0, 0), (5, len("Été à Öl 漢字 \U0001f600".encode()), 0, 0),
                    (6, 480, 464, 1), (6, 26, 0, 0), (None, 5, 0, 0), (None, 0, 0, 0)}
    assert remove_repeats(no_documents(spark)).collect() == []
