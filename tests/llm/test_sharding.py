"""Shards: full cover, gapless slots, fair shares and movement only into a new shard."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from rows import ODD_ROWS, no_documents, odd_documents

from staylens.llm.sharding import place_documents, shard_of, shard_tree, write_shards


def test_every_odd_row_gets_a_slot(spark):
    placed = place_documents(odd_documents(spark)).collect()
    want = Counter((row[0], len((row[1] or "").encode()) + 1, zlib.crc32((row[1] or "").encode())) for row in ODD_ROWS)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in placed) == want
    slots = defaultdict(list)
    for row in placed:
        slots[row.shard].append(row.slot)
        assert row.grown_shard in (row.shard, 16)
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())


def test_no_documents_give_no_rows(spark):
    assert place_documents(no_documents(spark)).collect() == []


def test_shares_follow_the_shard_count_and_growth_moves_rows_only_into_the_new_shard(spark):
    key = F.col("id")
    moved = (spark.range(40_000).select(shard_of(key, shard_tree(16)).alias("old"),
                                        shard_of(key, shard_tree(17)).alias("new")).groupBy("old", "new").count().collect())
    assert all(row.new in (row.old, 16) for row in moved)
    shares = Counter()
    for row in moved:
        shares[row.new] += row["count"]
    assert set(shares) == set(range(17))
    assert all(abs(count - 40_000 / 17) < 250 for count in shares.values())


def test_a_changed_weight_moves_rows_only_in_its_own_subtree(spark):
    before, after = shard_tree(16), shard_tree(16)
    after["region-1"]["rack-2"] = {4: 1.5, 5: 0.5}  # the rack's weight stays as it was
    key = F.col("id")
    moved = (spark.range(20_000).select(shard_of(key, before).alias("old"), shard_of(key, after).alias("new"))
             .where("old <> new").groupBy("old", "new").count().collect())
    assert {(row.old, row.new) for row in moved} == {(5, 4)}


def test_written_shards_hold_the_placed_documents(spark, tmp_path):
    docs = odd_documents(spark)
    write_shards(docs, f"{tmp_path}/out")
    written = spark.read.parquet(f"{tmp_path}/out")
    assert written.columns == [*docs.columns, "shard"]
    assert (sorted(map(str, written.select("doc_id", "shard").collect()))
            == sorted(map(str, place_documents(docs).select("doc_id", "shard").collect())))
