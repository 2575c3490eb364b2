"""Removal of long word sequences that other documents have already, found by recompression.

A text is compressed in rounds.  The first names every run of one repeated word; each
round then splits all names into left and right ones and gives every left name followed
by a right one a common new name.  Names are hashes of what they stand for, so all tasks give equal
sequences equal names without keeping a dictionary, and a name is settled by a
few words around it.  Equal sequences are therefore compressed alike inside, wherever
they lie.

Of every window of words, the first name of the highest round that is settled within the
window stands for it.  Windows in a row share such names, which makes a text some stretches:

1. Names that only one document has are in no repeated window.  This leaves out most text.
2. A stretch equal to one of an earlier document is repeated as a whole.
3. The stretches left are compared window by window, one copy of each.

Everything that is compared is a sum, a least or a join of numbers, which Spark can
split however often a sequence occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.filters import key_filter, passing
from staylens.llm.words import _powers, mix, word_hashes
from staylens.llm.workers import prepare_workers
from staylens.session import materialize

#: Rounds after which hardly any name is settled within 50 words.
ROUNDS = 11
#: Rounds whose names are too short to tell sequences apart.
LOW_ROUNDS = 5
#: Words that are compressed together; a longer text is compressed whole.
BLOCK_WORDS = 1 << 18
FAR = 1 << 60
ROW = ["doc", "text_hash"]
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Names(NamedTuple):
    """Names of one round in order of the text, and the words ``low`` to ``high`` that settle each."""

    names: np.ndarray
    low: np.ndarray
    high: np.ndarray


def name_runs(level: Names) -> Names:
    """One name for every run of equal names.  Where it begins and ends is settled by its neighbours."""
    names, low, high = level
    starts = np.flatnonzero(np.append(True, names[1:] != names[:-1]))
    sizes = np.diff(starts, append=len(names))
    return Names(np.where(sizes > 1, mix(names[starts] + sizes.astype(np.uint64) * _FACTOR), names[starts]),
                 np.append(-FAR, low[starts[1:] - 1]), np.append(high[starts[1:]], FAR))


def name_pairs(level: Names, turn: int) -> Names:
    """A common name for each left name followed by a right one; ``turn`` changes which are left.

    A left name stays alone if a left one follows, and a right name if a right one comes before.
    """
    names, low, high = level
    left = mix(names + np.uint64(turn)) >> np.uint64(63) > 0
    first = np.flatnonzero(left[:-1] & ~left[1:])
    low = np.where(left, low, np.append(-FAR, low[:-1]))
    new_high = np.where(left, np.append(high[1:], FAR), high)
    names = names.copy()
    names[first] = mix(names[first] * _FACTOR + names[first + 1])
    kept = np.ones(len(names), bool)
    kept[first + 1] = False
    return Names(names[kept], low[kept], new_high[kept])


def settled_names(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For the window of ``width`` words from each word on, the words ``low`` to ``high`` that settle its name."""
    windows = np.arange(len(words))
    low, high = windows.copy(), windows + 1
    level = name_runs(Names(words, low, high))
    for turn in range(1, ROUNDS + 1):
        level = name_pairs(level, turn)
        if turn <= LOW_ROUNDS:
            continue
        first = np.searchsorted(level.low, windows)
        inside = np.flatnonzero(np.append(level.high, 2 * FAR)[first] <= windows + width)
        low[inside], high[inside] = level.low[first[inside]], level.high[first[inside]]
    return low, high


class Stretches(NamedTuple):
    """Runs of ``counts`` windows with one name; ``keys`` are hashes of the words that settle it."""

    owners: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    keys: np.ndarray
    at: np.ndarray
    sums: np.ndarray


def sequence_hashes(sums: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the words between ``begins`` and ``ends``."""
    return mix((sums[ends] - sums[begins]) * _powers(_table_size(len(sums)))[1][begins] + (ends - begins).astype(np.uint64))


def _table_size(words: int) -> int:
    return max(BLOCK_WORDS, 1 << words.bit_length())


def stretches_of(texts: list[np.ndarray], width: int) -> Stretches:
    """The stretches of some texts, given as hashes of their words.  Texts under ``width`` words have none."""
    border = np.zeros(1, np.uint64)
    words = np.concatenate([part for text in texts for part in (text, border)])
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _powers(_table_size(len(sums)))[0][:len(words)], out=sums[1:])
    sizes = np.array([len(text) for text in texts])
    firsts = np.cumsum(sizes + 1) - sizes - 1
    low, high = settled_names(words, width)
    counts = np.maximum(sizes - width + 1, 0)
    owners = np.repeat(np.arange(len(texts)), counts)
    windows = np.arange(counts.sum()) + np.repeat(firsts - np.cumsum(counts) + counts, counts)
    low, high = low[windows], high[windows]
    new = np.append(True, (low[1:] != low[:-1]) | (high[1:] != high[:-1]) | (owners[1:] != owners[:-1]))[:len(windows)]
    at = np.flatnonzero(new)
    return Stretches(owners[at], windows[at] - firsts[owners[at]], np.diff(at, append=len(windows)),
                     sequence_hashes(sums, low[at], high[at]), windows[at], sums)


def text_blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, Stretches]]:
    """Some rows' ``doc, text_hash`` and their stretches, from batches of ``doc, text_hash, text``."""
    rows, texts, size = [], [], 0
    for batch in batches:
        for doc, text_hash, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            words = word_hashes(text.as_py())
            if len(words) >= width:
                rows.append((doc, text_hash))
                texts.append(words)
                size += len(words)
            if size >= BLOCK_WORDS // 2:
                yield np.array(rows, np.int64), stretches_of(texts, width)
                rows, texts, size = [], [], 0
    if rows:
        yield np.array(rows, np.int64), stretches_of(texts, width)


def shared_keys(texts: DataFrame, width: int) -> DataFrame:
    """``key`` of the names that several documents have."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, found in text_blocks(batches, width):
            docs = rows[found.owners, 0]
            order = np.lexsort([docs, found.keys])
            keys, docs = found.keys[order], docs[order]
            first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            last = np.append(first[1:], len(keys)) - 1
            yield pa.RecordBatch.from_arrays([pa.array(keys[first].view(np.int64)), pa.array(docs[first]), pa.array(docs[last])],
                                             names=["key", "least", "most"])

    return (texts.mapInArrow(find, "key long, least long, most long").groupBy("key")
            .agg(F.min("least").alias("least"), F.max("most").alias("most")).where("least < most").select("key"))


def shared_stretches(texts: DataFrame, shared, width: int) -> DataFrame:
    """``doc, text_hash, start, key, hash, windows``: stretches whose name passes the broadcast filter ``shared``.

    ``windows`` has a hash for each window, and ``hash`` one for all words of the stretch.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, found in text_blocks(batches, width):
            chosen = passing(shared.value, found.keys)
            owners, starts, counts, keys, at = (column[chosen] for column in found[:5])
            ends = np.cumsum(counts)
            windows = np.arange(counts.sum()) + np.repeat(at - ends + counts, counts)
            hashes = sequence_hashes(found.sums, windows, windows + width)
            whole = sequence_hashes(found.sums, at, at + counts + width - 1)
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows[owners, 0]), pa.array(rows[owners, 1]), pa.array(starts), pa.array(keys.view(np.int64)),
                 pa.array(whole.view(np.int64)), lists], names=[*ROW, "start", "key", "hash", "windows"])

    return texts.mapInArrow(find, "doc long, text_hash long, start long, key long, hash long, windows array<long>")


def repeated_windows(stretches: DataFrame) -> DataFrame:
    """``doc, text_hash, start, count``: runs of windows that a document with a smaller id has too."""
    firsts = materialize(stretches.groupBy("key", "hash").agg(F.min("doc").alias("first")), "first-stretches")
    several = firsts.groupBy("key").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("key")
    whole = (stretches.select(*ROW, "start", "key", "hash", F.size("windows").cast("long").alias("count"))
             .join(firsts, ["key", "hash"]).where("doc > first").select(*ROW, "start", "count"))
    # One document of each kind of stretch is enough to tell whether others have its windows.
    kinds = firsts.join(several, "key").select("key", "hash", F.col("first").alias("doc"))
    windows = materialize(stretches.join(kinds, ["key", "hash", "doc"])
                          .select(*ROW, "start", F.posexplode("windows").alias("nth", "window")), "compared-windows")
    earliest = windows.groupBy("window").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    single = (windows.join(earliest, "window").where("doc > first")
              .select(*ROW, (F.col("start") + F.col("nth")).alias("start"), F.lit(1).cast("long").alias("count")))
    return whole.unionByName(single)


def without_windows(text: bytes, places: list[dict], width: int) -> tuple[int, int, str]:
    """A text's words, how many of them ``places`` cover, and the others joined by spaces."""
    words = text.split()
    if not places:
        return len(words), 0, b" ".join(words).decode()
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, [place["start"] for place in places], 1)
    np.add.at(edges, [place["start"] + place["count"] + width - 1 for place in places], -1)
    kept = np.cumsum(edges[:-1]) == 0
    return len(words), int(len(words) - kept.sum()), b" ".join(compress(words, kept.tolist())).decode()


def remove_shared_passages(docs: DataFrame, width: int = 50) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for every row of ``docs``.

    ``kept`` is the text's words, joined by single spaces, without those covered by a
    sequence of ``width`` words that also starts in a document with a smaller id (null is
    the smallest).  Sequences are judged on the input.  Words are what ASCII white space
    separates, unchanged; a null text has none.  What repeats only within one document
    stays, and so do rows with the same id beside each other.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-2 ** 63)).alias("doc"),
                        F.xxhash64(text).alias("text_hash"), text.cast("binary").alias("text"), "doc_id")
    plain = texts.select(*ROW, "text")
    shared = spark.sparkContext.broadcast(key_filter(materialize(shared_keys(plain, width), "shared-names")))
    stretches = materialize(shared_stretches(plain, shared, width), "shared-stretches")
    places = materialize(repeated_windows(stretches).groupBy(*ROW)
                         .agg(F.collect_set(F.struct("start", "count")).alias("places")), "shared-passages")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [without_windows(text.as_py(), places or [], width)
                     for text, places in zip(batch.column(1), batch.column(2).to_pylist())]
            columns = list(zip(*found)) or [[]] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(column, kind) for column, kind in zip(columns, (pa.int64(), pa.int64(), pa.string())))],
                names=["doc_id", "n_words", "n_removed", "kept"])

    return (texts.join(places, ROW, "left").select(F.col("doc_id").cast("long"), "text", "places")
            .mapInArrow(remove, "doc_id long, n_words long, n_removed long, kept string"))
