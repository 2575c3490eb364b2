"""Phrases against counting every run of words in Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from rows import no_documents, odd_documents

from staylens.llm import phrases
from staylens.llm.phrases import mine_phrases


def plain_phrases(rows, least, best, share):
    counts, totals = {}, Counter()
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\v\f\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                counts.setdefault(lang or "und", Counter()).update(
                    tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        kept = []
        for phrase, a in f.items():
            if len(phrase) < 2 or a < least:
                continue
            longer = [b for other, b in f.items() if len(phrase) < len(other) and b >= least and any(
                other[i:i + len(phrase)] == phrase for i in range(len(other) - len(phrase) + 1))]
            if any(100 * b >= share * a for b in longer):
                continue
            cuts = [(2_000_000 * a // (f[phrase[:k]] + f[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            kept.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:best], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(found)


def invented_texts(seed):
    rng = random.Random(seed)
    words = ["a", "B", "b", "cc", "Dé", "dé", "e|f", " ", "g-h"] + [f"r{i}" for i in range(200)]
    fixed = ["new york city", "of the", "in spite of the", "a a a a a", "b a b a b"]
    rows = []
    for i in range(300):
        parts = [rng.choice([rng.choice(words), rng.choice(words[:6]), rng.choice(fixed)]) for _ in range(rng.randrange(60))]
        text = "".join(part + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n"]) for part in parts)
        rows.append((text, rng.choice(["en", "en", "de", "und", None])))
    return rows


@pytest.mark.parametrize("block, best", [(8 << 20, 1000), (500, 7)])
def test_phrases_equal_counting_all_runs(spark, monkeypatch, block, best):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", block)
    rows = invented_texts(block)
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(3)
    found = mine_phrases(docs, least=5, best=best).collect()
    assert sorted(map(tuple, found)) == plain_phrases(rows, 5, best, 80)
    assert {len(r.phrase.split(" ")) for r in found} == {2, 3, 4}


def test_scores_are_exact_beyond_64_bits(spark):
    big = 4 * 10 ** 18
    row = spark.createDataFrame([(big, [big], [big + 1])], "a long, lefts array<long>, rights array<long>")
    assert row.select(phrases.lowest_cut(2)["score"]).first()[0] == 2_000_000 * big // (2 * big + 1)


def test_odd_rows(spark):
    found = {(r.lang, r.phrase, r.a) for r in mine_phrases(odd_documents(spark)).collect()}
    # "same words here " * 30, twice: every run of four words occurs 54 times or more.
    assert {phrase for lang, phrase, _ in found} >= {"same words here same"} and {lang for lang, *_ in found} == {"en"}
    assert mine_phrases(no_documents(spark)).collect() == []
