"""Phrases whose words occur together more often than apart, for each language.

Counts are kept as one stream for each number of words, as in the estimation of large
language models.  A phrase's stream is merged in step with the stream of phrases one
word shorter, twice: in prefix order, where a phrase meets its first words and these
meet their continuations, and in suffix order, where it meets its last words.  So the
counts of both sides of every cut and of all extensions come from sorted merges; no
table of counts is held in memory.

Only frequent phrases matter, and all parts of one are frequent too.  Texts are
therefore read three times: words are counted, then pairs of frequent words, then runs
of frequent pairs.  What is frequent is sent to the tasks as a filter of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.filters import key_filter, passing
from staylens.llm.words import mix, word_places
from staylens.llm.workers import prepare_workers
from staylens.session import materialize

#: Words in the longest phrases.
MOST_WORDS = 4
#: Bytes of text that are counted together.
BLOCK_BYTES = 8 << 20
#: Lower-cases A to Z and writes every end of a piece as a line break.
_SPLIT = bytes(10 if chr(b) in ".,;:!?\n\v\f\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))
_PAIR = np.uint64(0xC2B2AE3D27D4EB4F)


class Words(NamedTuple):
    """The words of some texts in order: ``ids`` differ by word and language, ``joined`` words are followed in their piece."""

    data: bytes
    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray
    joined: np.ndarray


def words_of(texts: list[bytes], languages: np.ndarray) -> Words:
    """All words of ``texts``, whose languages are given as hashes."""
    data = b"\n".join(texts).translate(_SPLIT)
    hashes, starts, ends = word_places(data)
    firsts = np.cumsum([0] + [len(text) + 1 for text in texts[:-1]])
    owners = np.searchsorted(firsts, starts, "right") - 1
    pieces = np.searchsorted(np.flatnonzero(np.frombuffer(data, np.uint8) == 10), starts)
    joined = np.append(pieces[1:] == pieces[:-1], False) if len(starts) else np.zeros(0, bool)
    return Words(data, mix(hashes ^ languages[owners]), starts, ends, owners, joined)


def counted(docs: DataFrame, count: Callable[[Words, list[str]], pa.RecordBatch], schema: str) -> DataFrame:
    """What ``count`` finds in the texts of every task, some megabytes at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, names, languages, size = [], [], [], 0
        for batch in batches:
            for name, language, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                texts.append(text.as_py())
                names.append(name)
                languages.append(language)
                size += len(texts[-1])
                if size >= BLOCK_BYTES:
                    yield count(words_of(texts, np.array(languages).view(np.uint64)), names)
                    texts, names, languages, size = [], [], [], 0
        if texts:
            yield count(words_of(texts, np.array(languages).view(np.uint64)), names)

    lang = F.coalesce("lang", F.lit("und"))
    return (docs.select(lang.alias("lang"), F.xxhash64(lang).alias("language"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text")).mapInArrow(run, schema))


def count_words(docs: DataFrame) -> DataFrame:
    """``lang, word, id, n``: occurrences of each word; the row without a word has the number of all words."""
    def count(words: Words, names: list[str]) -> pa.RecordBatch:
        ids, first, times = np.unique(words.ids, return_index=True, return_counts=True)
        texts = [words.data[a:b].decode() for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())]
        langs = [names[owner] for owner in words.owners[first].tolist()]
        totals: dict[str, int] = {}
        for name, size in zip(names, np.bincount(words.owners, minlength=len(names)).tolist()):
            totals[name] = totals.get(name, 0) + size
        return pa.RecordBatch.from_arrays(
            [pa.array(langs + list(totals), pa.string()), pa.array(texts + [None] * len(totals), pa.string()),
             pa.array(np.append(ids.view(np.int64), np.zeros(len(totals), np.int64))),
             pa.array(times.tolist() + list(totals.values()), pa.int64())], names=["lang", "word", "id", "n"])

    return (counted(docs, count, "lang string, word string, id long, n long")
            .groupBy("lang", "word", "id").agg(F.sum("n").alias("n")))


def pair_keys(words: Words) -> np.ndarray:
    """One hash for every word and its successor."""
    return mix(words.ids[:-1] * _PAIR + words.ids[1:])


def frequent_pairs(docs: DataFrame, frequent, least: int) -> DataFrame:
    """``key`` of the pairs of neighbours that occur ``least`` times or more.  ``frequent`` is the filter of frequent words."""
    def count(words: Words, names: list[str]) -> pa.RecordBatch:
        known = passing(frequent.value, words.ids)
        keys, times = np.unique(pair_keys(words)[words.joined[:-1] & known[:-1] & known[1:]], return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(times)], names=["key", "n"])

    return (counted(docs, count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least).select("key"))


def frequent_runs(docs: DataFrame, frequent, pairs) -> DataFrame:
    """``w1, w2, w3, w4, n``: for every place with a frequent pair, the run of up to four words that begins there.

    A run ends where its piece does or where a pair is not frequent; missing words are 0.
    """
    def count(words: Words, names: list[str]) -> pa.RecordBatch:
        known = passing(frequent.value, words.ids)
        linked = words.joined[:-1] & known[:-1] & known[1:]
        linked[linked] = passing(pairs.value, pair_keys(words)[linked])
        linked = np.append(linked, np.zeros(MOST_WORDS, bool))
        ids = np.append(words.ids, np.zeros(MOST_WORDS, np.uint64))
        at = np.flatnonzero(linked)
        columns, reached, key = [ids[at]], np.ones(len(at), bool), ids[at]
        for step in range(1, MOST_WORDS):
            reached = reached & linked[at + step - 1]
            columns.append(np.where(reached, ids[at + step], np.uint64(0)))
            key = mix(key * _PAIR + columns[-1])
        _, first, times = np.unique(key, return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays([*(pa.array(column[first].view(np.int64)) for column in columns), pa.array(times)],
                                          names=[*WORD_COLUMNS, "n"])

    return (counted(docs, count, ", ".join(f"{name} long" for name in [*WORD_COLUMNS, "n"]))
            .groupBy(*WORD_COLUMNS).agg(F.sum("n").alias("n")))


WORD_COLUMNS = [f"w{i}" for i in range(1, MOST_WORDS + 1)]


def merged(phrases: DataFrame, shorter: DataFrame, size: int) -> DataFrame:
    """Phrases of ``size`` words (``w1 ..., a``) with what is known of their parts, from the stream of phrases one word shorter.

    ``lefts`` has the counts of the first 1, 2 ... words and ``rights`` those of what follows them.
    """
    part = WORD_COLUMNS[:size - 1]
    first = shorter.select(*part, "lang", F.col("phrase").alias("begin"),
                           F.concat("lefts", F.array("a")).alias("lefts")).hint("merge")
    rest = shorter.select(*(F.col(name).alias(later) for name, later in zip(part, WORD_COLUMNS[1:size])), "last",
                          F.concat(F.array("a"), "rights").alias("rights")).hint("merge")
    return (phrases.join(first, part).join(rest, WORD_COLUMNS[1:size])
            .select(*WORD_COLUMNS[:size], "a", "lang", F.concat_ws(" ", "begin", "last").alias("phrase"), "last", "lefts", "rights"))


def not_in_longer(phrases: DataFrame, longer: DataFrame, size: int, share: int) -> DataFrame:
    """``phrases`` of which less than ``share`` percent lie in any one phrase that is a word longer.

    No phrase with more words can hold a greater part, as it holds one of these.
    """
    part = WORD_COLUMNS[:size]
    after = longer.groupBy(*part).agg(F.max("a").alias("after")).hint("merge")
    before = (longer.groupBy(*(F.col(name).alias(earlier) for name, earlier in zip(WORD_COLUMNS[1:], part)))
              .agg(F.max("a").alias("before")).hint("merge"))
    most = F.greatest(F.coalesce("after", F.lit(0)), F.coalesce("before", F.lit(0)))
    return phrases.join(after, part, "left").join(before, part, "left").where(100 * most < share * F.col("a"))


def lowest_cut(size: int) -> Column:
    """``score, k, l, r`` of the cut with the lowest score, after ``k`` of a phrase's words."""
    def cut(k: int) -> Column:
        left, right = F.col("lefts")[k - 1], F.col("rights")[k - 1]
        # Products may need more than 64 bits; decimals hold them exactly.
        sides = left.cast("decimal(20,0)") + right.cast("decimal(20,0)")
        times = F.col("a").cast("decimal(20,0)") * F.lit(2_000_000).cast("decimal(7,0)")
        return F.struct(F.call_function("div", times, sides).alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r"))

    return F.array_min(F.array(*(cut(k) for k in range(1, size))))


def mine_phrases(docs: DataFrame, least: int = 30, best: int = 2000, share: int = 80) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's ``best`` phrases of two to four words.

    A phrase occurs ``a`` times, ``least`` or more; it is cut where its parts, occurring
    ``l`` and ``r`` times, have the lowest ``score``, 2,000,000 * a / (l + r).  ``n`` is the number
    of all words of the language.  A phrase that lies in a longer one at least ``share`` percent of the
    time is left out.  Case counts only beyond A to Z, and phrases never cross punctuation
    or line breaks.  Null languages count as ``und``, null and empty texts have no words,
    and repeated rows count as often as they occur.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    words = materialize(count_words(docs).where((F.col("n") >= least) | F.col("word").isNull()), "frequent-words")
    single = words.where("word is not null")
    frequent = spark.sparkContext.broadcast(key_filter(single.select(F.col("id").alias("key"))))
    pairs = spark.sparkContext.broadcast(key_filter(materialize(frequent_pairs(docs, frequent, least), "frequent-pairs")))
    runs = materialize(frequent_runs(docs, frequent, pairs), "frequent-runs")

    none = F.array().cast("array<long>")
    streams = [single.select(F.col("id").alias("w1"), F.col("n").alias("a"), "lang", F.col("word").alias("phrase"),
                             F.col("word").alias("last"), none.alias("lefts"), none.alias("rights"))]
    for size in range(2, MOST_WORDS + 1):
        part = WORD_COLUMNS[:size]
        phrases = (runs.where(F.col(part[-1]) != 0).groupBy(*part).agg(F.sum("n").alias("a")).where(F.col("a") >= least))
        streams.append(materialize(merged(phrases, streams[-1], size), "phrases"))

    scored = None
    for size in range(2, MOST_WORDS + 1):
        phrases = streams[size - 1]
        if size < MOST_WORDS:
            phrases = not_in_longer(phrases, streams[size], size, share)
        part = phrases.select("lang", "phrase", "a", lowest_cut(size).alias("cut"))
        scored = part if scored is None else scored.unionByName(part)
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    totals = words.where("word is null").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
