"""Ranked search that looks at few documents: posting lists with range-maximum tables.

Every task indexes the documents it reads, some thousands at a time.  A word's posting
list holds the word's part of each document's score, and a sparse table over the list
gives the largest part within any interval of documents at once.  The sum over a query's
words bounds what any document of the interval can score.

Intervals are taken up best first.  The document with the largest single part is scored
and splits its interval in two, each with a bound of its own.  What cannot reach the
k-th best score so far is never looked at.  Many intervals of all queries are handled in
one step.

Only words of queries are indexed, and they are counted once, whatever the number of
queries.  All scores are whole numbers, so that every task and every order of adding
gives the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.filters import key_filter, passing
from staylens.llm.search import query_blocks
from staylens.llm.words import word_hashes
from staylens.llm.workers import prepare_workers
from staylens.session import fresh_dir, materialize

#: Documents that are indexed together.
INDEX_DOCS = 4096
#: Intervals of each query that are split in one step.
STEP_INTERVALS = 32
NAMELESS = np.iinfo(np.int64).max
#: Lower-cases A to Z and makes white space of all other ASCII characters but digits and letters.
_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


class Queries(NamedTuple):
    """Queries as places in a sorted vocabulary; those of query i are ``terms[starts[i]:starts[i + 1]]``."""

    ids: np.ndarray
    starts: np.ndarray
    terms: np.ndarray
    times: np.ndarray
    vocabulary: np.ndarray
    weights: np.ndarray


class Index(NamedTuple):
    """Posting lists of all words one after another.

    ``ranks[word, doc]`` is the place in the list of the first posting from ``doc`` on, and
    ``tables[j][p]`` the place of the largest of ``2 ** j`` parts from ``p`` on.
    """

    ids: np.ndarray
    docs: np.ndarray
    parts: np.ndarray
    ranks: np.ndarray
    tables: list[np.ndarray]


def count_terms(docs: DataFrame, wanted=None) -> DataFrame:
    """``doc_id, length, terms, counts``: how many terms a text has, and which distinct ones how often.

    With the broadcast filter ``wanted``, only terms that pass it are listed.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, counts = [], [], []
            for text in batch.column(1):
                found = word_hashes((text.as_py() or b"").translate(_TERMS))
                lengths.append(len(found))
                distinct, times = np.unique(found if wanted is None else found[passing(wanted.value, found)], return_counts=True)
                terms.append(distinct.view(np.int64))
                counts.append(times)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int64())),
                 pa.array(counts, pa.list_(pa.int64()))], names=["doc_id", "length", "terms", "counts"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
            .mapInArrow(count, "doc_id long, length long, terms array<long>, counts array<long>"))


def read_queries(rows: pa.Table) -> Queries:
    """Queries from ``query_id, term, times, weight``, one row per distinct term."""
    ids, terms, times, weights = (rows.column(name).to_numpy() for name in ("query_id", "term", "times", "weight"))
    vocabulary, first, places = np.unique(terms, return_index=True, return_inverse=True)
    order = np.argsort(ids, kind="stable")
    names, starts = np.unique(ids[order], return_index=True)
    return Queries(names, np.append(starts, len(ids)), places[order], times[order], vocabulary, weights[first])


def index_documents(ids: np.ndarray, damping: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray,
                    queries: Queries) -> Index:
    """Posting lists of the queries' terms.  ``sizes`` are the documents' numbers of entries in ``terms``."""
    owners = np.repeat(np.arange(len(ids)), sizes)
    places = np.minimum(np.searchsorted(queries.vocabulary, terms), len(queries.vocabulary) - 1)
    asked = queries.vocabulary[places] == terms
    owners, places, counts = owners[asked], places[asked], counts[asked]
    parts = queries.weights[places] * (1_000_000_000 * counts // (1000 * counts + 8 * damping[owners]))

    # Documents with the same strongest word lie together: intervals are then alike inside, and their bounds low.
    strongest = np.zeros(len(ids), np.int64)
    ascending = np.argsort(parts, kind="stable")
    strongest[owners[ascending]] = places[ascending] + 1
    order = np.argsort(strongest, kind="stable")
    owners = np.argsort(order)[owners]

    by_term = np.lexsort([owners, places])
    owners, places, parts = owners[by_term], places[by_term], parts[by_term]
    ranks = np.zeros((len(queries.vocabulary), len(ids) + 1), np.int32)
    ranks[places, owners + 1] = 1
    np.cumsum(ranks, axis=1, out=ranks)
    longest = int(ranks[:, -1].max(initial=0))
    ranks += np.searchsorted(places, np.arange(len(ranks)))[:, None].astype(np.int32)
    tables = [np.arange(len(parts), dtype=np.int32)]
    for j in range(1, longest.bit_length()):
        last, half = tables[-1], 1 << (j - 1)
        left, right = last[:-half], last[half:]
        tables.append(np.where(parts[left] >= parts[right], left, right))
    return Index(ids[order], owners, parts, ranks, tables)


def largest_parts(index: Index, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Places of the largest parts between ``begins`` and ``ends``, which must not be equal."""
    found = np.empty(len(begins), np.int32)
    level = np.frexp(ends - begins)[1] - 1
    for j in np.unique(level):
        at = np.flatnonzero(level == j)
        left, right = index.tables[j][begins[at]], index.tables[j][ends[at] - (1 << int(j))]
        found[at] = np.where(index.parts[left] >= index.parts[right], left, right)
    return found


def spread_terms(queries: Queries, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For queries ``asked``, repeats included: which of them each term belongs to, and its place in ``queries.terms``."""
    sizes = queries.starts[asked + 1] - queries.starts[asked]
    owners = np.repeat(np.arange(len(asked)), sizes)
    return owners, np.arange(len(owners)) + np.repeat(queries.starts[asked] - np.cumsum(sizes) + sizes, sizes)


def bounded_intervals(index: Index, queries: Queries, asked: np.ndarray, low: np.ndarray, high: np.ndarray,
                      least: np.ndarray) -> np.ndarray:
    """``query, low, high, bound, split`` of the intervals in which a document could score ``least`` or more.

    ``split`` is the document with the largest single part.
    """
    owners, at = spread_terms(queries, asked)
    terms = queries.terms[at]
    begins, ends = index.ranks[terms, low[owners]], index.ranks[terms, high[owners]]
    some = np.flatnonzero(begins < ends)
    owners = owners[some]
    best = largest_parts(index, begins[some], ends[some])
    parts = index.parts[best] * queries.times[at[some]]
    bounds = np.zeros(len(asked), np.int64)
    np.add.at(bounds, owners, parts)
    order = np.argsort(parts, kind="stable")
    splits = np.zeros(len(asked), np.int64)
    splits[owners[order]] = index.docs[best[order]]
    return np.stack([asked, low, high, bounds, splits])[:, bounds >= np.maximum(least[asked], 1)]


def score_documents(index: Index, queries: Queries, asked: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """The score of each of ``docs`` for the query at the same place in ``asked``."""
    owners, at = spread_terms(queries, asked)
    terms = queries.terms[at]
    places = index.ranks[terms, docs[owners]]
    held = np.flatnonzero(places < index.ranks[terms, docs[owners] + 1])
    scores = np.zeros(len(asked), np.int64)
    np.add.at(scores, owners[held], index.parts[places[held]] * queries.times[at[held]])
    return scores


def best_first(index: Index, queries: Queries, found: np.ndarray, k: int) -> np.ndarray:
    """``found`` (``query, score, doc_id``, at most ``k`` for each query) with better documents of the index in it."""
    def threshold() -> np.ndarray:
        least = np.zeros(len(queries.ids), np.int64)
        full = np.bincount(found[0], minlength=len(least)) == k
        np.minimum.at(worst := np.full(len(least), NAMELESS), found[0], found[1])
        least[full] = worst[full]
        return least

    everyone = np.arange(len(queries.ids))
    waiting = bounded_intervals(index, queries, everyone, np.zeros_like(everyone), np.full_like(everyone, len(index.ids)), threshold())
    while waiting.shape[1]:
        waiting = waiting[:, np.lexsort([-waiting[3], waiting[0]])]
        now = np.arange(waiting.shape[1]) - np.searchsorted(waiting[0], waiting[0]) < STEP_INTERVALS
        asked, low, high, _, splits = waiting[:, now]
        new = np.stack([asked, score_documents(index, queries, asked, splits), index.ids[splits]])
        found = np.hstack([found, new])
        found = found[:, np.lexsort([found[2], -found[1], found[0]])]
        found = found[:, np.arange(found.shape[1]) - np.searchsorted(found[0], found[0]) < k]
        least = threshold()
        asked, low, high = np.tile(asked, 2), np.append(low, splits + 1), np.append(splits, high)
        some = low < high
        split = bounded_intervals(index, queries, asked[some], low[some], high[some], least)
        rest = waiting[:, ~now]
        waiting = np.hstack([rest[:, rest[3] >= least[rest[0]]], split])
    return found


def best_of_tasks(counted: DataFrame, sent, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """``query_id, doc_id, score``: the best ``k`` documents of each task for the queries in the broadcast ``sent``."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, found, parts, size = sent.value, np.zeros((3, 0), np.int64), [], 0

        def finish() -> np.ndarray:
            return best_first(index_documents(*map(np.concatenate, zip(*parts)), queries), queries, found, k)

        for batch in batches:
            ids, lengths, terms, counts = batch.columns
            # Python's numbers cannot overflow here.
            damping = np.array([25 + 75 * length * n_docs // n_terms for length in lengths.to_pylist()], np.int64)
            parts.append((ids.fill_null(NAMELESS).to_numpy(), damping, terms.value_lengths().to_numpy(),
                          terms.flatten().to_numpy(), counts.flatten().to_numpy()))
            size += len(ids)
            if size >= INDEX_DOCS:
                found, parts, size = finish(), [], 0
        if size:
            found = finish()
        yield pa.RecordBatch.from_arrays(
            [pa.array(queries.ids[found[0]]), pa.array(found[2], mask=found[2] == NAMELESS), pa.array(found[1])],
            names=["query_id", "doc_id", "score"])

    return counted.mapInArrow(search, "query_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, doc_id, score``: the ``k`` documents with the highest scores for each query, best first.

    ``docs`` has ``doc_id, text`` and ``queries`` has ``query_id, text``.  Terms are runs of
    letters and digits, and of any characters beyond ASCII; only A to Z lose their case.  A
    term weighs more the fewer documents have it, and counts more the more often and the
    shorter the document; a query's repeats count.  Documents that share no term with a
    query are not found.  Of equal scores the smaller id comes first, null last.  Texts under one query
    id are one query, exact repeats of a row count once, and queries without an id are left out.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    rows = queries.where("query_id is not null").select(F.col("query_id").cast("long").alias("doc_id"), "text").distinct()
    asked = materialize(count_terms(rows).select(F.col("doc_id").alias("query_id"), F.explode(F.arrays_zip("terms", "counts")).alias("t"))
                        .groupBy("query_id", F.col("t.terms").alias("term")).agg(F.sum("t.counts").alias("times")), "query-terms")
    wanted = spark.sparkContext.broadcast(key_filter(asked.select(F.col("term").alias("key")).distinct()))
    counted = materialize(count_terms(docs, wanted).where("length > 0"), "term-counts")
    n_docs, n_terms = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    spread = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    weight = F.floor(1000 * F.ln((2.0 * n_docs + 2) / (2 * F.col("df") + 1)))
    terms, blocks = query_blocks(materialize(asked.join(spread.withColumn("weight", weight), "term"), "query-weights"))

    found = fresh_dir(spark, "ranked")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    schema = "query_id long, rank int, doc_id long, score long"
    spark.createDataFrame([], schema).write.parquet(f"{found}/part=-1")  # there may be nothing else
    for block in range(blocks):
        rows = terms.where(F.col("block") == block).select("query_id", "term", "times", "weight").toArrow()
        if not rows.num_rows:
            continue
        sent = spark.sparkContext.broadcast(read_queries(rows))
        (best_of_tasks(counted, sent, n_docs, n_terms, k).withColumn("rank", F.row_number().over(order))
         .where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score").write.parquet(f"{found}/part={block}"))
        sent.destroy()
    return spark.read.schema(schema).parquet(found).select("query_id", "rank", "doc_id", "score")
