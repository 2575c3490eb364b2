"""Exact top-k search: the documents with the highest BM25 scores for each query.

Every task indexes the documents it reads, some thousands at a time, and keeps its
own best ``k`` for each query; word weights come from all documents, so the best of
all tasks are the best of all documents.  Documents are never shuffled: queries go
to them, in blocks of bounded size.

Most documents are never scored in full.  As in block-max WAND, an index keeps the
largest weight that each frequent word has in a block of documents.  The postings of
the rarer words are walked first; a block is scored only if the rare words' score of
one of its documents, with the block's largest weights added, can reach the k-th best
score known so far.  Bounds are tested for many queries and documents at once instead
of moving one cursor per word.

Weights are rounded to whole steps, so that sums are exact in any order and equal
texts have equal scores wherever they lie.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.words import plain_words
from staylens.llm.workers import prepare_workers
from staylens.session import fresh_dir, materialize

SATURATION, LENGTH_SHARE = 1.2, 0.75
#: Steps in a weight of 1.
STEPS = 1 << 16
#: A word in more than this share of documents has block maxima; the others have postings.
FREQUENT = 0.05
#: Documents and words (with repeats across documents) that are indexed together.
INDEX_DOCS, INDEX_WORDS = 2048, 2_000_000
#: Documents that share their largest weights.
BLOCK_DOCS = 64
#: Queries scored in one step, and words of the queries that are sent to the documents together.
STEP_QUERIES, SENT_WORDS = 128, 1_000_000


class Queries(NamedTuple):
    """Queries as positions in a sorted vocabulary; the words of query i are ``words[starts[i]:starts[i + 1]]``."""

    ids: np.ndarray
    starts: np.ndarray
    words: np.ndarray
    vocabulary: np.ndarray
    rarity: np.ndarray
    #: The place of a frequent word among the frequent ones; -1 for others.
    frequent: np.ndarray


class Index(NamedTuple):
    """Some documents' weights: a matrix for frequent words, postings for others."""

    ids: np.ndarray
    weights: np.ndarray
    maxima: np.ndarray
    starts: np.ndarray
    docs: np.ndarray
    doc_weights: np.ndarray


def count_words(docs: DataFrame) -> DataFrame:
    """``doc_id, length, words, counts``: hashes of each text's distinct words and how often it has them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(plain_words(text.as_py() or "").view(np.int64), return_counts=True)
                     for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([int(times.sum()) for _, times in found], pa.int64()),
                 pa.array([words for words, _ in found], pa.list_(pa.int64())),
                 pa.array([times.astype(np.int32) for _, times in found], pa.list_(pa.int32()))],
                names=["doc_id", "length", "words", "counts"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(count, "doc_id long, length long, words array<long>, counts array<int>"))


def read_queries(rows: pa.Table, frequent_from: float) -> Queries:
    """Queries from ``query_id, word, rarity, n_docs``, one row per word."""
    ids, words, rarity, n_docs = (rows.column(name).to_numpy() for name in ("query_id", "word", "rarity", "n_docs"))
    vocabulary, first, places = np.unique(words, return_index=True, return_inverse=True)
    order = np.argsort(ids, kind="stable")
    names, starts = np.unique(ids[order], return_index=True)
    often = n_docs[first] > frequent_from
    return Queries(names, np.append(starts, len(ids)), places[order], vocabulary, rarity[first],
                   np.where(often, np.cumsum(often) - 1, -1))


def index_documents(ids: np.ndarray, lengths: np.ndarray, sizes: np.ndarray, words: np.ndarray, counts: np.ndarray,
                    queries: Queries, mean_length: float) -> Index:
    """Index what the queries ask for.  ``sizes`` are the documents' numbers of entries in ``words``."""
    owners = np.repeat(np.arange(len(ids)), sizes)
    places = np.minimum(np.searchsorted(queries.vocabulary, words), len(queries.vocabulary) - 1)
    asked = queries.vocabulary[places] == words
    owners, places, counts = owners[asked], places[asked], counts[asked]
    damping = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * lengths / mean_length)
    weights = np.rint(queries.rarity[places] * counts * (SATURATION + 1) / (counts + damping[owners]) * STEPS)

    rows = queries.frequent[places]
    often = rows >= 0
    matrix = np.zeros((queries.frequent.max() + 1, len(ids)))
    matrix[rows[often], owners[often]] = weights[often]
    # Documents that repeat the same word most lie together, so that blocks are alike inside and their maxima low.
    repeats = matrix / queries.rarity[queries.frequent >= 0][:, None]
    order = np.argsort(repeats.argmax(axis=0), kind="stable") if len(matrix) else np.arange(len(ids))
    matrix, moved = matrix[:, order], np.argsort(order)
    by_word = np.flatnonzero(~often)[np.argsort(places[~often], kind="stable")]
    starts = np.append(0, np.cumsum(np.bincount(places[by_word], minlength=len(queries.vocabulary))))
    return Index(ids[order], matrix, np.maximum.reduceat(matrix, np.arange(0, len(ids), BLOCK_DOCS), axis=1),
                 starts, moved[owners[by_word]], weights[by_word])


def score_documents(index: Index, queries: Queries, first: int, last: int, least: np.ndarray, k: int) -> np.ndarray:
    """Scores of the index's documents for queries ``first`` to ``last``; 0 where one can't be among the best ``k``.

    ``least`` has each query's k-th best score so far.
    """
    words = queries.words[queries.starts[first]:queries.starts[last]]
    askers = np.repeat(np.arange(last - first), np.diff(queries.starts[first:last + 1]))
    rows = queries.frequent[words]
    asked = np.zeros((last - first, len(index.weights)))
    asked[askers[rows >= 0], rows[rows >= 0]] = 1

    words, askers, n_docs = words[rows < 0], askers[rows < 0], len(index.ids)
    lengths = index.starts[words + 1] - index.starts[words]
    postings = np.arange(lengths.sum()) + np.repeat(index.starts[words] - np.cumsum(lengths) + lengths, lengths)
    cells = np.repeat(askers * n_docs, lengths) + index.docs[postings]
    scores = np.bincount(cells, index.doc_weights[postings], (last - first) * n_docs).astype(float).reshape(-1, n_docs)

    if n_docs >= k:  # k documents reach this by their rare words alone
        least = np.maximum(least, np.partition(scores, n_docs - k, axis=1)[:, n_docs - k])
    blocks = np.arange(0, n_docs, BLOCK_DOCS)
    bounds = np.maximum.reduceat(scores, blocks, axis=1) + asked @ index.maxima
    open_blocks = bounds >= np.maximum(least, 1)[:, None]
    for number, start in enumerate(blocks):
        block = slice(start, start + BLOCK_DOCS)
        reach = open_blocks[:, number]
        scores[~reach, block] = 0
        if reach.any():
            scores[reach, block] += asked[reach] @ index.weights[:, block]
    return scores


def keep_best(best: np.ndarray, best_ids: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
    """Put better documents into the rows of ``best`` and ``best_ids``; of equal scores the smaller id is better."""
    k = best.shape[1]
    better = np.flatnonzero((scores >= np.maximum(best[:, -1:], 1)).any(axis=1))
    if not len(better):
        return
    both = np.hstack([best[better], scores[better]])
    cut = np.partition(both, both.shape[1] - k, axis=1)[:, both.shape[1] - k]
    rows, columns = np.nonzero(both >= np.maximum(cut, 1)[:, None])
    values = both[rows, columns]
    found = np.where(columns < k, best_ids[better[rows], np.minimum(columns, k - 1)], ids[np.maximum(columns - k, 0)])
    order = np.lexsort([found, -values, rows])
    ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)  # rows are sorted before and after ordering
    kept = ranks < k
    order, rows, ranks = order[kept], rows[kept], ranks[kept]
    best[better] = 0
    best[better[rows], ranks] = values[order]
    best_ids[better[rows], ranks] = found[order]


def best_of_tasks(counted: DataFrame, sent, mean_length: float, k: int) -> DataFrame:
    """``query_id, doc_id, score``: the best ``k`` documents of each task for the queries in the broadcast ``sent``."""
    nameless = np.iinfo(np.int64).max

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = sent.value
        best = np.zeros((len(queries.ids), k))
        best_ids = np.full(best.shape, nameless)

        def finish(parts: list[tuple]) -> None:
            index = index_documents(*map(np.concatenate, zip(*parts)), queries, mean_length)
            for first in range(0, len(queries.ids), STEP_QUERIES):
                last = min(first + STEP_QUERIES, len(queries.ids))
                scores = score_documents(index, queries, first, last, best[first:last, -1], k)
                keep_best(best[first:last], best_ids[first:last], scores, index.ids)

        parts, n_docs, n_words = [], 0, 0
        for batch in batches:
            ids, lengths, words, counts = batch.columns
            parts.append((ids.fill_null(nameless).to_numpy(), lengths.to_numpy(), words.value_lengths().to_numpy(),
                          words.flatten().to_numpy(), counts.flatten().to_numpy()))
            n_docs, n_words = n_docs + len(ids), n_words + len(parts[-1][3])
            if n_docs >= INDEX_DOCS or n_words >= INDEX_WORDS:
                finish(parts)
                parts, n_docs, n_words = [], 0, 0
        if n_docs:
            finish(parts)
        rows, ranks = np.nonzero(best)
        found = best_ids[rows, ranks]
        yield pa.RecordBatch.from_arrays(
            [pa.array(queries.ids[rows]), pa.array(found, mask=found == nameless), pa.array(best[rows, ranks] / STEPS)],
            names=["query_id", "doc_id", "score"])

    return counted.mapInArrow(search, "query_id long, doc_id long, score double")


def query_blocks(words: DataFrame) -> tuple[DataFrame, int]:
    """``words`` with a column ``block``, and the number of blocks.

    A block has at most ``SENT_WORDS`` rows, unless a single query has more.
    """
    sizes = materialize(words.groupBy("query_id").agg(F.count(F.lit(1)).alias("size")), "query-sizes")
    blocks = 1 + (sizes.agg(F.sum("size")).first()[0] or 0) // SENT_WORDS
    while True:
        block = F.pmod(F.xxhash64("query_id"), F.lit(blocks))
        filled = sizes.groupBy(block.alias("block")).agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("queries"))
        if filled.where((F.col("size") > SENT_WORDS) & (F.col("queries") > 1)).isEmpty():
            return words.withColumn("block", block), blocks
        blocks *= 2


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, doc_id, score``: the ``k`` documents with the highest BM25 scores for each query.

    ``docs`` has ``doc_id, text``; ``queries`` has ``query_id, text``.  Whole texts
    are used on both sides, without case and punctuation; each distinct word of a
    query counts once.  Texts under one query id are one query; queries without an
    id are left out.  Of equal scores the smaller id comes first, null last.
    Documents that share no word with a query are not found, so a query can have
    fewer than ``k`` rows, or none if it is null or has no words.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    counted = materialize(count_words(docs), "word-counts")
    n_docs, mean_length = counted.agg(F.count(F.lit(1)), F.avg("length")).first()
    asked = (count_words(queries.where("query_id is not null").select(F.col("query_id").alias("doc_id"), "text"))
             .select(F.col("doc_id").alias("query_id"), F.explode("words").alias("word")).distinct())
    spread = counted.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n_docs"))
    rarity = F.log1p((F.lit(n_docs) - F.col("n_docs") + 0.5) / (F.col("n_docs") + 0.5))
    words, blocks = query_blocks(materialize(asked.join(spread.withColumn("rarity", rarity), "word"), "query-words"))

    found = fresh_dir(spark, "found")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    schema = "query_id long, rank int, doc_id long, score double"
    spark.createDataFrame([], schema).write.parquet(f"{found}/part=-1")  # there may be nothing else
    for block in range(blocks):
        rows = words.where(F.col("block") == block).select("query_id", "word", "rarity", "n_docs").toArrow()
        if not rows.num_rows:
            continue
        sent = spark.sparkContext.broadcast(read_queries(rows, FREQUENT * n_docs))
        (best_of_tasks(counted, sent, mean_length, k).withColumn("rank", F.row_number().over(order))
         .where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")
         .write.parquet(f"{found}/part={block}"))
        sent.destroy()
    return spark.read.schema(schema).parquet(found).select("query_id", "rank", "doc_id", "score")
