"""Packing: exact token ids, full cover of every sequence, and as few sequences as best fit needs."""

from __future__ import annotations

import os
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from rows import ODD_ROWS, no_documents, odd_documents
from tokenizers import Tokenizer

from staylens.llm import packing, workers
from staylens.llm.packing import word_ids, pack_documents, plan_sequences

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

DEFINITION = open(PATH, encoding="utf-8").read()


def plain_ids(text: str | None) -> list[int]:
    return Tokenizer.from_file(PATH).encode(text or "", add_special_tokens=False).ids + [1]


def test_odd_rows_are_packed_whole(spark):
    long = [(100 + k, f"Word{k}, it's 12 and more! " * 3 * k, "en", "a", 0, "x", 1) for k in range(9)]
    docs = odd_documents(spark).union(spark.createDataFrame(long, odd_documents(spark).schema))
    packed = pack_documents(docs, PATH, capacity=50).collect()
    want = Counter()
    for doc_id, text, *_ in ODD_ROWS + long:
        ids = plain_ids(text)
        for piece, at in enumerate(range(0, len(ids), 50)):
            part = ids[at:at + 50]
            want[doc_id, piece, at, len(part), zlib.crc32(np.array(part, "<u4").tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in packed) == want
    sequences = defaultdict(list)
    for row in packed:
        sequences[row.sequence_id].append((row.offset, row.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 50


def test_token_ids_come_with_each_piece(spark):
    rows = pack_documents(odd_documents(spark), PATH, capacity=50, with_ids=True).collect()
    assert len(rows) == pack_documents(odd_documents(spark), PATH, capacity=50).count()
    assert all(zlib.crc32(np.array(row.ids, "<u4").tobytes()) == row.ids_crc32 for row in rows)


def test_no_documents_give_no_rows(spark):
    assert pack_documents(no_documents(spark), PATH).collect() == []


@given(st.text(alphabet="aB'sé.,!<|>0½ \ń…漢", max_size=40))
@settings(max_examples=300, deadline=None)
def test_word_by_word_ids_equal_those_of_the_whole_text(text):
    known = word_ids(DEFINITION)
    want = known.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(known.of_text(text.encode()), "<u4").tolist() == want


def best_fit(lengths: list[int], capacity: int) -> int:
    """Sequences used by best fit over single pieces, longest first."""
    room: list[int] = []
    for length in sorted(lengths, reverse=True):
        fitting = [r for r in room if r >= length]
        if fitting:
            room.remove(min(fitting))
        room.append((min(fitting) if fitting else capacity) - length)
    return len(room)


@given(st.lists(st.integers(1, 30), max_size=120))
@settings(max_examples=300, deadline=None)
def test_the_plan_places_each_length_as_best_fit_over_single_pieces_does(lengths):
    counts = Counter(lengths)
    places = defaultdict(list)
    for length, first, last, each, sequence, offset in plan_sequences(dict(counts), 30):
        for rank in range(first, last + 1):
            places[sequence + (rank - first) // each].append((offset + (rank - first) % each * length, length))
            counts[length] -= 1
    assert not any(counts.values())
    for found in places.values():
        found.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(found, found[1:]))
        assert found[0][0] == 0 and sum(found[-1]) <= 30
    assert len(places) == best_fit(lengths, 30)


def test_an_idle_worker_gives_up_what_it_kept(monkeypatch):
    given_up = []
    monkeypatch.setattr(workers, "IDLE_SECONDS", 0.1)
    workers.end_task(lambda: given_up.append("first"))
    workers.begin_task()
    time.sleep(0.3)
    workers.end_task(lambda: given_up.append("second"))
    time.sleep(0.5)
    assert given_up == ["second"]


def test_a_new_word_memory_returns_what_reading_the_tokenizer_took(monkeypatch):
    returned = []
    monkeypatch.setattr(packing, "return_memory", lambda: returned.append(True))
    word_ids.cache_clear()
    assert word_ids(DEFINITION) is word_ids(DEFINITION)
    assert returned == [True]
