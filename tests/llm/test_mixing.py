"""Mixing: targets against repeated resharing, balanced totals, and equal reruns."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from rows import ODD_ROWS, no_documents, odd_documents

from staylens.llm.mixing import mix_documents, mix_report, settle, source_targets


def reshared(sizes: list[int], share: float = 1.5, cap: float = 2.0) -> list[float]:
    """Share by weight, cut at the cap, and share the excess again until nothing is above."""
    weights = [(3, 1, 2)[i % 3] for i in range(len(sizes))]
    targets, free, left = [0.0] * len(sizes), set(range(len(sizes))), share * sum(sizes)
    while free:
        level = left / sum(weights[i] for i in free)
        above = {i for i in free if level * weights[i] > cap * sizes[i]}
        for i in above or free:
            targets[i] = cap * sizes[i] if above else level * weights[i]
            left -= targets[i]
        free = free - above if above else set()
    return targets


@pytest.mark.parametrize("sizes", [[10, 10, 10], [5, 100, 1000, 3, 0, 77], [1], [0, 0], [1000, 1, 1, 1]])
def test_targets_equal_repeated_resharing(spark, sizes):
    names = [f"s{i:02}" for i in range(len(sizes) - 1)] + [None]
    found = source_targets(spark.createDataFrame(list(zip(names, sizes)), "source string, source_size long")).collect()
    by_name = {row.source: row.target for row in found}
    assert [by_name[name] for name in names] == pytest.approx(reshared(sizes))


def test_settling_keeps_both_totals():
    rng = np.random.default_rng(3)
    chances, sizes = rng.random(500), rng.integers(0, 4000, 500)
    open_end = settle(chances, sizes, rng, last=False)
    assert ((open_end > 0) & (open_end < 1)).sum() <= 2
    assert open_end.sum() == pytest.approx(chances.sum())
    assert (open_end * sizes).sum() == pytest.approx((chances * sizes).sum())
    closed = settle(chances, sizes, rng, last=True)
    assert set(closed) <= {0.0, 1.0} and abs(closed.sum() - chances.sum()) < 1


def test_each_document_is_taken_as_often_as_its_chance_says():
    rng = np.random.default_rng(4)
    chances, sizes = np.array([0.2, 0.5, 0.9, 0.4, 0.7]), np.array([3, 50, 7, 7, 20])
    taken = np.mean([settle(chances, sizes, rng, last=True) for _ in range(6000)], axis=0)
    assert taken == pytest.approx(chances, abs=0.03)


def words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def test_odd_rows_come_back_with_whole_multiples(spark):
    rows = mix_report(odd_documents(spark)).collect()
    assert Counter((r.doc_id, r.size) for r in rows) == Counter((row[0], words(row[1])) for row in ODD_ROWS)
    assert all(r.taken in (0, r.size, 2 * r.size) for r in rows)
    assert mix_report(no_documents(spark)).collect() == []


def test_sources_come_near_their_targets_and_reruns_agree(spark):
    rows = [(i, "w " * (i * 37 % 90), "en", f"s{i % 7 if i % 3 else 0}", 0, None, None) for i in range(3000)]
    docs = spark.createDataFrame(rows, odd_documents(spark).schema)
    first = mix_report(docs).collect()
    taken, target = defaultdict(int), {}
    for row in first:
        taken[row.source_size] += row.taken
        target[row.source_size] = row.target
    assert all(abs(taken[source] - target[source]) <= 90 for source in target)
    assert sorted(first) == sorted(mix_report(docs.repartition(5)).collect())


def test_the_mix_repeats_whole_rows(spark):
    docs = odd_documents(spark)
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(words(row.text) for row in mixed.collect()) == sum(row.taken for row in mix_report(docs).collect())
    assert mix_documents(no_documents(spark)).collect() == []
