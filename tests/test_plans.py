"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io
import os
import re
import tempfile

from staylens.plans import booking_queries as bq
from staylens.plans import jobs
from staylens.plans import listing_queries as lq
from staylens.plans import lookup_queries as uq


def _plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_metric_scan_reads_only_needed_columns(spark, sf_mid):
    plan = _plan(lq.price_trend(spark, sf_mid))
    assert "struct<file_id:bigint,last_scraped:string,zipcode:string,price:string>" in plan
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert not any("summary" in line or "listing_url" in line or "name:" in line for line in schemas)
    assert "PushedFilters: [IsNotNull(zipcode), Not(EqualTo(zipcode,)), IsNotNull(price)" in plan


def test_cleaning_is_built_in_expressions_only(spark, sf_mid):
    plan = _plan(lq.clean_listings(spark, sf_mid))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_record_table_is_not_shuffled_for_cleaning(spark, sf_mid):
    plan = _plan(lq.clean_listings(spark, sf_mid))
    assert plan.count("BroadcastHashJoin") >= 2
    # Only the counts of bad prices per file are exchanged, never the records themselves.
    exchanged = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert exchanged and not any("last_scraped" in columns or "name" in columns for columns in exchanged)
    assert "RoundRobinPartitioning" not in plan


def test_top_k_limits_before_the_shuffle(spark, sf_mid):
    for df in (bq.booking_feed(spark, sf_mid), uq.popular_lookups(spark, sf_mid)):
        plan = _plan(df)
        tree = plan.split("\n\n")[0]
        assert tree.count("WindowGroupLimit") == 2


def test_store_read_prunes_markets_and_columns(spark, sf_mid):
    store = tempfile.mkdtemp(prefix="run-")
    jobs.write_listings(lq.clean(spark, sf_mid), store)
    plan = _plan(jobs.read_listings(spark, store, "barbar-ford", ["zipcode", "price"]))
    assert "PartitionFilters: [isnotnull(market" in plan and "(market#" in plan
    assert "ReadSchema: struct<zipcode:int,price:decimal(12,2)>" in plan


def test_store_files_are_few_and_zipcode_filters_reach_the_scan(spark, sf_mid):
    import glob

    store = tempfile.mkdtemp(prefix="run-")
    jobs.write_listings(lq.clean(spark, sf_mid), store)
    files = glob.glob(f"{store}/listings/run=*/market=*/*.parquet")
    markets = glob.glob(f"{store}/listings/run=*/market=*")
    assert len(files) <= len(markets) + 8
    plan = _plan(jobs.read_listings(spark, store, None, ["zipcode", "price"]).where("zipcode = 40417"))
    assert "PushedFilters: [IsNotNull(zipcode), EqualTo(zipcode,40417)]" in plan


def test_lookups_read_only_the_published_panels(spark, sf_mid):
    table = tempfile.mkdtemp(prefix="run-")
    uq.publish_dashboard(spark, sf_mid, table)
    plan = _plan(uq.zipcode_lookup(spark, sf_mid, "02134", table=table))
    assert plan.count("Location:") == 1 and f"{table}/versions/v00000001" in plan
    assert "PushedFilters: [Or(" in plan and "EqualTo(zipcode,2134)" in plan and "Exchange" not in plan


def test_the_last_complete_panels_stay_readable(spark):
    table = tempfile.mkdtemp(prefix="run-")
    assert jobs.read_panels(spark, table).count() == 0
    old = spark.createDataFrame([("trend", "2134", 1, "2019-02-01", 80.0)], jobs.PANEL_SCHEMA)
    jobs.publish_panels(spark, old, table)
    # What a stopped publication leaves: rows, but no mark of completion.
    old.union(old).write.parquet(f"{table}/versions/v00000002")
    os.remove(f"{table}/versions/v00000002/_SUCCESS")
    assert jobs.read_panels(spark, table).count() == 1
    assert jobs.publish_panels(spark, old.limit(0), table).count() == 0


def test_parsers_pass_over_white_space_without_trimming(spark):
    from staylens.functions import parsing

    texts = spark.createDataFrame([(" \t94110.0\r\n", "\u000b$ 1,250.5 \f", "\n2019-01-07 ", " 7\n7 ")],
                                  "zipcode string, price string, day string, broken string")
    parsed = texts.select(parsing.parse_int("zipcode"), parsing.parse_number("zipcode"), parsing.parse_price("price").cast("string"),
                          parsing.parse_scrape_time("day").cast("date").cast("string"), parsing.parse_strict_int("broken"))
    assert tuple(parsed.first()) == (94110, 94110.0, "1250.50", "2019-01-07", None)
    assert "trim(" not in parsed._jdf.queryExecution().analyzed().toString()
