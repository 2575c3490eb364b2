"""Best-fit packing of token sequences, planned on the histogram of lengths.

Documents are tokenized once; what is shuffled from then on is a few numbers
per piece.  The plan is made from how many pieces have each length, so its size
depends on the capacity of a sequence and not on the number of documents.
Pieces then take the planned places by their rank among pieces of their length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.numbering import number_rows
from staylens.llm.workers import begin_task, end_task, prepare_workers, return_memory
from staylens.session import materialize

#: A Python worker remembers the ids of this many words, and of as many from before those.
REMEMBERED_WORDS = 100_000
PUNCTUATION = b".,;:!?*$%&#"
PIECE = ["doc_id", "piece", "start", "length", "ids_crc32"]
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def byte_characters() -> dict[int, int]:
    """The printable characters by which byte-level vocabularies write bytes.

    Printable Latin-1 characters stand for themselves, the others for the
    characters from 256 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: byte for byte in printable} | {byte: 256 + k for k, byte in enumerate(others)}


class WordIds(dict):
    """Token ids of words (UTF-8) as little-endian 32-bit numbers, found when first asked for.

    For byte-level tokenizers that treat white space only as a boundary, ignore
    case and never join letters with punctuation: a text's ids are then the ids of
    its words one after another.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.characters = byte_characters()
        self.earlier: dict[bytes, bytes] = {}
        self.numbers = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]

    def of_text(self, text: bytes) -> bytes:
        # Lower case makes more words alike, but could also spell a special token.
        words = (text if b"<|" in text else text.lower()).split()
        return b"".join(map(self.__getitem__, words))

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED_WORDS:  # common words come back from the earlier ones when next met
            self.earlier = dict(self)
            self.clear()
        ids = self[word] = self.earlier.get(word) or self.tokenized(word)
        return ids

    def tokenized(self, word: bytes) -> bytes:
        stem = word.rstrip(PUNCTUATION)
        letters = stem.decode()
        # Latin letters are left alone by Unicode normalisation and have simple lower case.
        if letters.isalpha() and max(letters) <= "\u00ff":
            if len(stem) < len(word):
                ids = self[stem] + self[word[len(stem):]]
            else:
                written = letters.lower().encode().decode("latin-1").translate(self.characters)
                ids = b"".join([self.numbers[token.id] for token in self.model.tokenize(written)])
        else:
            found = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
            ids = b"".join([self.numbers[i] for i in found])
        return ids


@lru_cache(maxsize=1)
def word_ids(definition: str) -> WordIds:
    """One memory of words per Python worker, kept from task to task until the worker is idle."""
    known = WordIds(definition)
    return_memory()  # reading the definition takes as much again as the tokenizer keeps
    return known


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1,
                 with_ids: bool = False) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of every document's token ids, and the ``ids`` if asked for.

    A document is the ids of its text (null: none) and then ``end_id``.  Longer
    ones than ``capacity`` are cut into full pieces and a last, shorter one.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begin_task()
        known = word_ids(definition.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = known.of_text(text.as_py() or b"") + end_id.to_bytes(4, "little")
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part),
                                 *([np.frombuffer(part, "<i4")] if with_ids else [])))
            columns = list(zip(*rows)) or [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds.values())],
                                             names=list(kinds))
        end_task(word_ids.cache_clear)

    kinds = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()}
    kinds |= {"ids": pa.list_(pa.int32())} if with_ids else {}
    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
            .mapInArrow(pieces, PIECE_SCHEMA + ", ids array<int>" * with_ids))


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length, by best fit from the longest down.

    Sequences with the same contents are planned as one group.  Returns runs
    ``(length, first_rank, last_rank, per_sequence, first_sequence, offset)``:
    pieces of that length with those ranks lie ``per_sequence`` to a sequence,
    from ``offset`` on.  Placing one length adds at most three groups, so there
    are fewer than ``3 * capacity`` of them, however many pieces there are.
    """
    room: dict[int, list[tuple[int, tuple]]] = {}  # room left -> (sequences, contents as a linked list)

    def put(sequences: int, left: int, contents: tuple) -> None:
        if sequences:
            room.setdefault(left, []).append((sequences, contents))

    for length in sorted(counts, reverse=True):
        waiting = counts[length]
        while waiting:
            left = min((r for r in room if r >= length), default=None)
            if left is None:
                left, contents = capacity, ()
                sequences = -(-waiting // (capacity // length))
            else:
                sequences, contents = room[left].pop()
                if not room[left]:
                    del room[left]
            each = left // length
            full = min(sequences, waiting // each)
            put(full, left - each * length, (length, each, contents))
            waiting -= full * each
            rest = sequences - full
            if rest and waiting:  # fewer than `each` pieces are left: they share one sequence
                put(1, left - waiting * length, (length, waiting, contents))
                rest, waiting = rest - 1, 0
            put(rest, left, contents)
    runs, ranks, sequence = [], Counter(), 0
    for _, groups in sorted(room.items()):
        for sequences, contents in groups:
            items = []
            while contents:
                length, each, contents = contents
                items.append((length, each))
            offset = 0
            for length, each in reversed(items):
                first = ranks[length]
                ranks[length] += sequences * each
                runs.append((length, first, ranks[length] - 1, each, sequence, offset))
                offset += length * each
            sequence += sequences
    return runs


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1,
                   with_ids: bool = False) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and ``offset`` there, and its token ``ids`` if asked for.

    Sequences hold at most ``capacity`` tokens.  A null or empty text is one
    piece holding ``end_id``; repeated rows are packed as often as they occur; no
    documents give no rows.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    spark = docs.sparkSession
    pieces = materialize(token_pieces(docs, tokenizer_path, capacity, end_id, with_ids), "token-pieces")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(
        plan_sequences(counts, capacity),
        "length long, first_rank long, last_rank long, per_sequence long, first_sequence long, first_offset long")
    ranked = number_rows(pieces.select(*PIECE), ["length"], "rank")
    nth = F.col("rank") - F.col("first_rank")
    # The plan's size is bounded by the capacity (see plan_sequences), whatever the input.
    packed = (ranked.join(F.broadcast(plan), "length")
              .where(F.col("rank").between(F.col("first_rank"), F.col("last_rank")))
              .select(*PIECE, (F.col("first_sequence") + F.floor(nth / F.col("per_sequence"))).alias("sequence_id"),
                      (F.col("first_offset") + nth % F.col("per_sequence") * F.col("length")).alias("offset")))
    if not with_ids:
        return packed
    same_piece = [F.col(f"p.{name}").eqNullSafe(F.col(f"i.{name}")) for name in PIECE]
    return packed.alias("p").join(pieces.dropDuplicates(PIECE).alias("i"), same_piece).select("p.*", "i.ids")
