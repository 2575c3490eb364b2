"""Removal of long byte strings that occur earlier in the corpus, by sorting suffixes in buckets.

A string of 100 bytes is removed wherever it starts after its first occurrence.
Finding these takes the order of all suffixes by their first 100 bytes, built one
bucket of suffixes at a time:

1. Every suffix gets a bucket from its own first 100 bytes: the least hash among
   their 32-byte strings.  Equal strings share a bucket, and neighbouring suffixes
   mostly do too, so a text becomes a list of stretches, each a run of suffixes.
2. Buckets with one stretch hold nothing repeated, unless it is periodic.  A stretch whose whole text has
   occurred before is repeated as a whole.  This needs hashes only, not texts.
3. The stretches left are those that are partly alike, or periodic.  Their texts are brought
   together by bucket, and a task sorts a bounded block of them at a time.  Long
   ties are resolved with a difference cover: the positions that are 0, 1, 2 or 4
   modulo 8 are ranked first, and any two suffixes reach two of these by the same
   short step, so their remaining bytes compare as two ranks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.words import _BYTE_CODES, _powers, mix
from staylens.llm.workers import prepare_workers
from staylens.session import materialize

LENGTH = 100
BUCKET_BYTES = 32
#: Suffixes of a text that are put into buckets in one step.
TEXT_BLOCK = 1 << 17
#: Bytes of text sorted in one step; a single bucket may exceed it.
SORT_BLOCK = 1 << 20
COVER = np.isin(np.arange(8), [0, 1, 2, 4])
ROW = ["doc", "text_hash"]


def stretches(text: bytes) -> tuple[np.ndarray, ...]:
    """``starts, counts, buckets, hashes, periodic`` of a text's runs of suffixes with one bucket.

    ``hashes`` covers all bytes of a run's strings.  ``periodic`` runs have the string
    that chose their bucket more than once, so they may repeat themselves.  Texts under
    ``LENGTH`` bytes have no runs.
    """
    found = []
    for begin in range(0, max(0, len(text) - LENGTH + 1), TEXT_BLOCK):
        data = np.frombuffer(text[begin:begin + TEXT_BLOCK + LENGTH - 1], np.uint8)
        powers, inverses = _powers(2 * TEXT_BLOCK)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * powers[:len(data)], out=sums[1:])
        hashed = mix((sums[BUCKET_BYTES:] - sums[:-BUCKET_BYTES]) * inverses[:len(data) - BUCKET_BYTES + 1])
        least, width, goal = hashed, 1, LENGTH - BUCKET_BYTES + 1
        while width < goal:
            step = min(width, goal - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        counts = np.diff(starts, append=len(least))
        hashes = mix((sums[starts + counts + LENGTH - 1] - sums[starts]) * inverses[starts] + counts.astype(np.uint64))
        windows = np.lib.stride_tricks.sliding_window_view(hashed, goal)
        first = starts + np.argmin(windows[starts], axis=1)
        ends = starts + counts - 1
        last = ends + goal - 1 - np.argmin(windows[ends, ::-1], axis=1)
        found.append((starts + begin, counts, least[starts].view(np.int64), hashes.view(np.int64), first != last))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64),) * 5


def later_occurrences(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """For each of ``suffixes``, in order of occurrence, whether its first 100 bytes came before."""
    padded = np.concatenate([text, np.zeros(2 * LENGTH, np.uint8)])
    eight = np.ndarray(len(padded) - 7, ">u8", padded, strides=(1,)).astype(np.uint64)
    cover = np.flatnonzero(COVER[np.arange(len(text)) % 8])
    ranks = np.zeros(len(padded), np.uint64)
    ranks[cover] = np.unique(eight[cover], return_inverse=True)[1]
    for step in (8, 16, 32, 24):  # ranks of 16, 32, 64 and at last 88 bytes
        ranks[cover] = np.unique(ranks[cover] << np.uint64(32) | ranks[cover + step], return_inverse=True)[1]
    repeated = np.zeros(len(suffixes), bool)
    for step in range(8):
        chosen = np.flatnonzero(COVER[(suffixes + step) % 8])
        at = suffixes[chosen]
        keys = np.stack([eight[at], ranks[at + step], eight[at + LENGTH - 16], eight[at + LENGTH - 8]])
        order = np.argsort(mix(mix(mix(keys[0]) + keys[1]) + keys[2]) + keys[3], kind="stable")
        same = (keys[:, order[1:]] == keys[:, order[:-1]]).all(axis=0)
        repeated[chosen[order[1:][same]]] = True
    return repeated


def runs_of_true(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the runs of true values."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2] - edges[::2]


def text_stretches(texts: DataFrame) -> DataFrame:
    """The stretches of all texts (``doc, text_hash, text``)."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            per_text = [stretches(text.as_py()) for text in batch.column(2)]
            owners = np.repeat(np.arange(len(per_text)), [len(found[0]) for found in per_text])
            columns = [np.concatenate(column).astype(kind) for column, kind in
                       zip(zip(*per_text), (np.int64, np.int32, np.int64, np.int64, bool))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owners)), batch.column(1).take(pa.array(owners)), *map(pa.array, columns)],
                names=[*ROW, "start", "count", "bucket", "hash", "periodic"])

    return texts.mapInArrow(find, "doc long, text_hash long, start long, count int, bucket long, hash long, periodic boolean")


def partly_alike(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``bucket, doc, text_hash, start, body``: the texts of the ``wanted`` stretches."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text_hash, text, places in zip(*(column.to_pylist() for column in batch.columns)):
                rows += [(p["bucket"], doc, text_hash, p["start"], text[p["start"]:p["start"] + p["count"] + LENGTH - 1])
                         for p in places]
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, [pa.int64()] * 4 + [pa.binary()])],
                names=["bucket", *ROW, "start", "body"])

    places = wanted.groupBy(*ROW).agg(F.collect_set(F.struct("bucket", "start", "count")).alias("places"))
    return (texts.join(places, ROW).select(*ROW, "text", "places")
            .mapInArrow(cut, "bucket long, doc long, text_hash long, start long, body binary"))


def sorted_buckets(bodies: DataFrame) -> DataFrame:
    """``doc, text_hash, start, count``: runs of repeated suffixes, from ``bodies`` in order of bucket and occurrence."""
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size, bucket = [], 0, None

        def finish() -> pa.RecordBatch:
            lengths = np.array([len(row[4]) for row in block], np.int64)
            begins = np.cumsum(lengths) - lengths
            counts = lengths - LENGTH + 1
            firsts = np.cumsum(counts) - counts
            suffixes = np.arange(counts.sum()) + np.repeat(begins - firsts, counts)
            flags = later_occurrences(np.frombuffer(b"".join(row[4] for row in block), np.uint8), suffixes)
            rows = []
            for (_, doc, text_hash, start, _), first, count in zip(block, firsts, counts):
                rows += [(doc, text_hash, start + int(at), int(n)) for at, n in zip(*runs_of_true(flags[first:first + count]))]
            return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in list(zip(*rows)) or [[]] * 4],
                                              names=[*ROW, "start", "count"])

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if size >= SORT_BLOCK and row[0] != bucket:
                    yield finish()
                    block, size = [], 0
                bucket = row[0]
                block.append(row)
                size += len(row[4])
        if block:
            yield finish()

    return (bodies.repartition("bucket").sortWithinPartitions("bucket", *ROW, "start")
            .mapInArrow(sort, "doc long, text_hash long, start long, count long"))


def without_spans(text: bytes, places: list[dict]) -> tuple[int, int, bytes]:
    """Bytes removed, maximal runs removed, and the bytes left, given runs of repeated suffixes."""
    edges = np.zeros(len(text) + 1, np.int64)
    for place in places:
        edges[place["start"]] += 1
        edges[place["start"] + place["count"] + LENGTH - 1] -= 1
    removed = np.cumsum(edges[:-1]) > 0
    return int(removed.sum()), len(runs_of_true(removed)[0]), np.frombuffer(text, np.uint8)[~removed].tobytes()


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``docs``.

    ``kept`` is the text's UTF-8 bytes without those covered by a 100-byte string that
    also starts earlier: in a document with a smaller id (null is the smallest), or
    before in the same one.  A null text is empty.  Rows with equal id and text are
    one document and are treated alike.
    """
    prepare_workers(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-2 ** 63)).alias("doc"),
                        F.xxhash64(text).alias("text_hash"), text.cast("binary").alias("text"), "doc_id")
    in_bucket = Window.partitionBy("bucket")
    whole = Window.partitionBy("bucket", "hash").orderBy(*ROW, "start")
    distinct = text_stretches(texts.select(*ROW, "text"))
    shared = materialize(
        distinct.withColumn("nth", F.dense_rank().over(whole))
        .withColumn("alike", F.min("hash").over(in_bucket) == F.max("hash").over(in_bucket))
        .where("nth > 1 or not alike or periodic").drop("hash", "alike", "periodic"), "shared-stretches")
    bodies = partly_alike(texts.select(*ROW, "text").dropDuplicates(ROW), shared.where("nth = 1"))
    repeated = (sorted_buckets(bodies).unionByName(shared.where("nth > 1").select(*ROW, "start", F.col("count").cast("long")))
                .groupBy(*ROW).agg(F.collect_set(F.struct("start", "count")).alias("places")))
    repeated = materialize(repeated, "repeated-strings")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, places = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            removed, spans, kept = zip(*(without_spans(t, p or []) for t, p in zip(texts, places)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, texts), pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (texts.join(repeated, ROW, "left").select(F.col("doc_id").cast("long"), "text", "places")
            .mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
