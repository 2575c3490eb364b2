"""Quality rules: counts against plain Python, exact tests, and the promised bound on lost documents."""

from __future__ import annotations

import re
from collections import Counter
from math import comb

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from rows import ODD_ROWS, no_documents, odd_documents

from staylens.llm import words as word_functions
from staylens.llm.quality import STEPS, choose_cutoff, judge_documents, keep_good, loss_is_below, text_counts

LABELS = "doc_id long, quality int, toxic int"


def plain_counts(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(5)}
    seen, again = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated)


@given(st.text(alphabet="ab#é漢|\n \t\x0b\x1c\xa0", max_size=80))
@settings(max_examples=400, deadline=None)
def test_counts_equal_plain_python(text):
    assert text_counts(text.encode())[:5] == plain_counts(text)


def test_long_texts_are_hashed_in_blocks_that_end_at_words(monkeypatch):
    text = ("alpha beta gamma " * 50 + "x" * 300 + " alpha").encode()
    whole = word_functions.word_hashes(text)
    monkeypatch.setattr(word_functions, "BLOCK", 64)
    assert (word_functions.word_hashes(text) == whole).all()
    assert whole[0] == whole[-1] and len(set(whole.tolist())) == 4


def test_loss_test_equals_the_binomial_sum():
    for rejected, total, loss, error in [(0, 100, 0.05, 0.05), (1, 100, 0.05, 0.05), (3, 200, 0.05, 0.01), (0, 0, 0.1, 0.5)]:
        tail = sum(comb(total, k) * loss ** k * (1 - loss) ** (total - k) for k in range(rejected + 1))
        assert loss_is_below(rejected, total, loss, error) == (total > 0 and tail <= error)


def test_cutoffs_break_the_bound_no_more_often_than_allowed():
    rng = np.random.default_rng(5)
    broken = 0
    for _ in range(400):
        steps = np.minimum(rng.geometric(0.05, 600), STEPS)
        cutoff = choose_cutoff(Counter(steps.tolist()), max_loss=0.05, error=0.1)
        broken += 0.95 ** cutoff > 0.05  # the true share above the cutoff
        assert cutoff < STEPS
    assert broken <= 400 * 0.1 + 15


def test_odd_rows_are_judged(spark):
    labels = spark.createDataFrame([(1, 1, 0), (6, None, None), (None, 1, 0)], LABELS)
    rows = judge_documents(odd_documents(spark), labels).collect()
    want = Counter((row[0], *plain_counts(row[1] or "")) for row in ODD_ROWS)
    assert Counter(tuple(row[:6]) for row in rows) == want
    for row in rows:
        assert row.base_failed == (row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words)
        assert row.kept == (not row.base_failed)  # too few labels to reject anything else
    assert judge_documents(no_documents(spark), labels.limit(0)).collect() == []


def test_symbol_heavy_texts_are_rejected_and_good_ones_stay(spark):
    """Invented texts: good ones of plain words, poor ones with symbols after every word."""
    good = [(i, " ".join(f"w{i}x{k}" for k in range(40)), "en", "a", 0, None, None) for i in range(3000)]
    poor = [(9000 + i, " ".join(f"w{i}x{k}###" for k in range(40)), "en", "a", 0, None, None) for i in range(50)]
    docs = spark.createDataFrame(good + poor, odd_documents(spark).schema)
    labels = spark.createDataFrame([(i, 1, 0) for i in range(2000)] + [(9000, 0, 0)], LABELS)
    kept = keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == list(range(3000))
