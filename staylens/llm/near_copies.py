"""Near copies: texts whose sets of five-word runs have a Jaccard similarity of 0.8 or more.

Texts are compared by MinHash bands.  Two texts that agree on any band are
candidates; the number of bands and of rows in each is chosen so that a pair at
the wanted similarity agrees on one with the wanted probability.  Candidates are
then verified on their full sets of runs.

Texts with equal sets are one node from the start, so copies are never compared.
Candidates meet in the task of their band's bucket, which compares them there and
returns, for each text, how many others it is linked to and to which part of the
bucket it belongs.  Pairs are never written out.  A bucket with many or very
long texts is cut into blocks, and every two of its blocks meet in a task.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.words import PLAIN_CHARACTER, mix, plain_words, window_hashes
from staylens.llm.workers import prepare_workers
from staylens.operators.identity import component_labels
from staylens.session import materialize

RUN_WORDS = 5
#: Texts of one bucket, and word runs of all of them, that fill a block; two blocks are compared in one step.
BLOCK_TEXTS = 512
BLOCK_RUNS = 1 << 20


def choose_bands(similarity: float, recall: float, most_hashes: int = 128) -> tuple[int, int]:
    """``(bands, rows)`` with the most rows per band that reach ``recall`` at ``similarity``.

    More rows let fewer unlike texts meet; ``most_hashes`` bounds the work per text.
    """
    chosen = None
    for rows in range(1, most_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows))
        if bands * rows > most_hashes:
            break
        chosen = bands, rows
    if chosen is None:
        raise ValueError("more hashes are needed for this recall")
    return chosen


def word_runs(text: str) -> np.ndarray:
    """Sorted distinct hashes of the five-word runs of a text.

    Case and punctuation are ignored.  A shorter text is one run; a text without
    words has none.
    """
    words = plain_words(text)
    return np.unique(window_hashes(words, max(1, min(RUN_WORDS, len(words)))))


def band_hashes(runs: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash per band of the MinHash signature of a non-empty set."""
    rng = np.random.default_rng(11)
    factors = rng.integers(1, 2 ** 63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    offsets = rng.integers(0, 2 ** 63, bands * rows, dtype=np.uint64)
    least = np.full(bands * rows, 2 ** 64 - 1, np.uint64)
    for start in range(0, len(runs), 4096):
        hashed = runs[start:start + 4096, None] * factors + offsets
        np.minimum(least, hashed.min(axis=0), out=least)
    combined = np.arange(bands, dtype=np.uint64)
    for column in least.reshape(bands, rows).T:
        combined = mix(combined + column)
    return combined


def text_signatures(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """``doc_id, text_hash, set_id, n_runs, bands``; the last three are null for texts without words."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, sizes, signatures = [], [], []
            for text in batch.column(2):
                runs = word_runs(text.as_py() or "")
                sets.append(hashlib.blake2b(runs.tobytes(), digest_size=16).hexdigest() if len(runs) else None)
                sizes.append(len(runs) or None)
                signatures.append(band_hashes(runs, bands, rows).view(np.int64) if len(runs) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sets, pa.string()), pa.array(sizes, pa.int64()),
                 pa.array(signatures, pa.list_(pa.int64()))], names=["doc_id", "text_hash", "set_id", "n_runs", "bands"])

    return (docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
            .mapInArrow(sign, "doc_id long, text_hash long, set_id string, n_runs long, bands array<long>"))


def candidate_blocks(sets: DataFrame) -> DataFrame:
    """``set_id, band, meeting, block, alone`` for every block comparison a text takes part in.

    ``sets`` has ``set_id, n_runs, bands``.  Buckets of one text are left out, and so are
    buckets with exactly the texts of a bucket in an earlier band.
    """
    placed = sets.select("set_id", "n_runs", F.posexplode("bands").alias("band", "hash"))
    buckets = (placed.groupBy("band", "hash")
               .agg(F.count(F.lit(1)).alias("texts"), F.sum("n_runs").alias("runs"), F.bit_xor(F.xxhash64("set_id")).alias("members"),
                    F.min("set_id").alias("least"))
               .where("texts > 1").groupBy("texts", "runs", "members", "least")
               .agg(F.min(F.struct("band", "hash")).alias("first")).select("texts", "runs", "first.*"))
    full = F.greatest(F.col("texts") / BLOCK_TEXTS, F.col("runs") / BLOCK_RUNS)
    blocks = F.least(F.ceil(full), "texts").cast("int")
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    return (placed.join(buckets, ["band", "hash"]).withColumn("blocks", blocks).withColumn("block", block)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("set_id", "band", "block", (F.col("block") == F.col("other")).alias("alone"),
                    F.xxhash64("band", "hash", F.least("block", "other"), F.greatest("block", "other")).alias("meeting")))


def shared_runs(runs: list[np.ndarray]) -> np.ndarray:
    """How many runs each two of the sets share, as a square matrix."""
    owners = np.repeat(np.arange(len(runs)), [len(r) for r in runs])
    _, codes, times = np.unique(np.concatenate(runs), return_inverse=True, return_counts=True)
    numbers = np.cumsum(times > 1) - 1
    in_two = times[codes] > 1
    owners, codes = owners[in_two], numbers[codes[in_two]]
    order = np.argsort(codes, kind="stable")
    owners, codes = owners[order], codes[order]
    shared = np.zeros((len(runs), len(runs)), np.float32)
    for start in range(0, int(codes[-1]) + 1 if len(codes) else 0, 8192):
        part = slice(*np.searchsorted(codes, [start, start + 8192]))
        holds = np.zeros((len(runs), 8192), np.float32)
        holds[owners[part], codes[part] - start] = 1
        shared += holds @ holds.T
    return shared


def link_texts(band: int, blocks: np.ndarray, alone: bool, bands: np.ndarray, runs: list[np.ndarray],
               similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """For texts that meet: links first found here, and the smallest position each is connected to.

    Two texts may meet in several bands; their link counts in the first one.
    """
    sizes = np.array([len(r) for r in runs], np.float32)
    shared = shared_runs(runs)
    linked = shared >= similarity * (sizes[:, None] + sizes - shared) - 1e-3
    np.fill_diagonal(linked, False)
    if not alone:
        linked &= blocks[:, None] != blocks
    left, right = np.nonzero(linked)
    new = np.argmax(bands[left] == bands[right], axis=1) == band if len(left) else np.zeros(0, bool)
    links = np.bincount(left[new], minlength=len(runs))
    roots = np.arange(len(runs))
    while len(left):
        lower = roots.copy()
        np.minimum.at(lower, left, roots[right])
        lower = lower[lower]
        if (lower == roots).all():
            break
        roots = lower
    return links, np.where(linked.any(axis=1), roots, -1)


def verified_links(meetings: DataFrame, similarity: float) -> DataFrame:
    """``set_id, links, part`` for texts with a link, from rows sorted by ``meeting``."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, members = None, []

        def finish() -> list[tuple]:
            if len(members) < 2:
                return []
            ids, band, blocks, alone, bands, runs = zip(*members)
            links, roots = link_texts(band[0], np.array(blocks), alone[0], np.array(bands), list(runs), similarity)
            return [(ids[i], int(links[i]), f"{now}/{roots[i]}") for i in np.flatnonzero(roots >= 0)]

        def table(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows)) or [[]] * 3
            return pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, (pa.string(), pa.int64(), pa.string()))],
                names=["set_id", "links", "part"])

        for batch in batches:
            found = []
            meeting, ids, band, block, alone, bands, runs = batch.columns
            for i, key in enumerate(meeting.to_pylist()):
                if key != now:
                    found += finish()
                    now, members = key, []
                members.append((ids[i].as_py(), band[i].as_py(), block[i].as_py(), alone[i].as_py(),
                                bands[i].values.to_numpy(), runs[i].values.to_numpy()))
            yield table(found)
        yield table(finish())

    return meetings.mapInArrow(verify, "set_id string, links long, part string")


def runs_of(texts: DataFrame) -> DataFrame:
    """``set_id, bands, runs``: the full sets of word runs, from ``set_id, bands, text``."""
    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [word_runs(text.as_py()).view(np.int64) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(runs, pa.list_(pa.int64()))],
                                             names=["set_id", "bands", "runs"])

    return texts.select("set_id", "bands", "text").mapInArrow(expand, "set_id string, bands array<long>, runs array<long>")


def near_copy_classes(docs: DataFrame, similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """``doc_id, text_hash, class_id, n_links, n_copies, class_key`` for every row of ``docs``.

    ``class_id`` is the smallest id among the documents connected by links, directly
    or through others.  ``n_links`` counts the different texts the document is
    linked to, ``n_copies`` the rows whose text has the same word runs, itself
    included.  A text without words (null, empty, only punctuation) is linked to
    nothing and is its own class.  ``class_key`` tells classes apart even where ids
    are null or repeated; it is null for texts without words.
    """
    prepare_workers(docs.sparkSession)
    signed = materialize(text_signatures(docs, *choose_bands(similarity, recall)), "signatures")
    sets = materialize(signed.where("set_id is not null").groupBy("set_id")
                       .agg(F.min(F.struct(F.coalesce("doc_id", F.lit(-1)).alias("doc_id"), "text_hash")).alias("shown"),
                            F.min("doc_id").alias("least_id"), F.count(F.lit(1)).alias("n_copies"),
                            F.any_value("n_runs").alias("n_runs"), F.any_value("bands").alias("bands")), "text-sets")
    meetings = materialize(candidate_blocks(sets), "meetings")
    wanted = meetings.select("set_id").distinct().join(sets, "set_id").select("set_id", "bands", "shown.*")
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"),
                        F.xxhash64("text").alias("text_hash"), "text")
    runs = materialize(runs_of(texts.join(wanted, ["doc_id", "text_hash"])).dropDuplicates(["set_id"]), "word-runs")
    compared = (meetings.join(runs, "set_id").repartition("meeting").sortWithinPartitions("meeting")
                .select("meeting", "set_id", "band", "block", "alone", "bands", "runs"))
    links = materialize(verified_links(compared, similarity), "text-links")
    labels = component_labels(links.select(F.col("set_id").alias("id"), F.col("part").alias("key")))
    linked = (labels.join(links.groupBy(F.col("set_id").alias("id")).agg(F.sum("links").alias("n_links")), "id")
              .join(sets.select(F.col("set_id").alias("id"), "least_id"), "id"))
    classes = linked.groupBy("label").agg(F.min("least_id").alias("class_id"))
    named = linked.join(classes, "label").select(F.col("id").alias("set_id"), "label", "n_links", "class_id")
    # Written first, so that the join below has nothing but its two inputs and a set with very many copies can be split.
    of_set = materialize(sets.select("set_id", "least_id", "n_copies").join(named, "set_id", "left"), "set-classes")
    return (signed.join(of_set, "set_id", "left")
            .select("doc_id", "text_hash", F.coalesce("class_id", "least_id", "doc_id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("n_copies", F.lit(1)).alias("n_copies"),
                    F.coalesce("label", "set_id").alias("class_key")))


def keep_one_of_each(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one document of every class of near copies, its columns as they are.

    The one with the smallest id stays (and, under one id, the smallest text hash).
    Texts without words all stay.
    """
    classes = materialize(near_copy_classes(docs, similarity), "near-copy-classes")
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    kept = (classes.where("class_key is not null").groupBy("class_key").agg(F.min(row).alias("kept"))
            .select("kept.doc_id", "kept.text_hash"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("_id"),
                       F.xxhash64("text").alias("_hash"))
    wordless = rows.where(F.coalesce(~F.col("row.text").rlike(PLAIN_CHARACTER), F.lit(True)))
    with_words = rows.where(F.col("row.text").rlike(PLAIN_CHARACTER))
    stay = with_words.join(kept, F.col("_id").eqNullSafe(kept["doc_id"]) & (F.col("_hash") == kept["text_hash"]))
    return stay.dropDuplicates(["_id", "_hash"]).select("row.*").unionByName(wordless.select("row.*"))
