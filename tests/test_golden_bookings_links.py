"""Hand-built booking messages, log lines and index pages."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from staylens.operators import bookings, links

MESSAGE_SCHEMA = "partition int, offset bigint, timestamp timestamp, key binary, value binary"


def _messages(spark, values):
    t = dt.datetime(2019, 3, 1, 9, 0, 0)
    rows = [(0, i, t, None, v if isinstance(v, (bytes, type(None))) else v.encode())
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_decoding_rules(spark):
    msgs = _messages(spark, [
        "02134,120,2019-03-01 08:00:00",
        '"94110","250","2019-03-01 08:00:01"',
        "94110,300,2019-03-01 08:00:02,extra",
        "94110,300",
        '94110,"1,250",2019-03-01 08:00:03',
        "",
        b"94110,1\xff0,2019-03-01 08:00:04",  # made-up invalid UTF-8 bytes
        "94110,ask,2019-03-01 08:00:05",
        "94110,10, 2019-03-01 08:00:06",
    ])
    got = {r["offset"]: (r["zipcode"], r["price"], r["timestamp"], r["ok"])
           for r in bookings.decode_bookings(msgs).collect()}
    assert got[0] == ("02134", Decimal("120.00"), dt.datetime(2019, 3, 1, 8, 0, 0), True)
    assert got[1] == ("94110", Decimal("250.00"), dt.datetime(2019, 3, 1, 8, 0, 1), True)
    assert got[2] == ("94110", Decimal("300.00"), dt.datetime(2019, 3, 1, 8, 0, 2), True)
    for bad in (3, 4, 5, 6, 7, 8):
        assert got[bad] == (None, None, None, False)
    rejects = {r["offset"]: r["value"] for r in bookings.rejected_messages(msgs).collect()}
    assert set(rejects) == {3, 4, 5, 6, 7, 8}
    assert rejects[6] == "94110,1�0,2019-03-01 08:00:04"


def test_encoding_keeps_zipcode_text_and_rejects_short_lines(spark):
    log = spark.createDataFrame([("2017-06-01 10:00:00.123456,02134,55555,120",),
                                 ("2017-06-01 10:00:01,94110,1\r",),
                                 ("2017-06-01 10:00:02,94110,7,99\r",)], "value string")
    sent = F.lit(dt.datetime(2019, 3, 1, 8, 0, 0)).cast("timestamp")
    out = [r["value"] for r in bookings.encode_bookings(log, sent).collect()]
    assert sorted(out) == ["02134,120,2019-03-01 08:00:00", "94110,99,2019-03-01 08:00:00"]
    assert [r["value"] for r in bookings.short_log_lines(log).collect()] == ["2017-06-01 10:00:01,94110,1\r"]
    decoded = bookings.decode_bookings(_messages(spark, out)).where("ok")
    assert sorted(r["zipcode"] for r in decoded.collect()) == ["02134", "94110"]


def test_log_validation(spark):
    log = spark.createDataFrame([("2017-06-01 10:00:00.123456,02134,55555,120",), ("",),
                                 ("2017-06-01 10:00:00,94110,5,\"1,250\"",),
                                 ("2017-06-01 10:00:00,94110-1234,5,99\r",)], "value string")
    got = {r["line"]: r for r in bookings.validate_log(log).collect()}
    first = got["2017-06-01 10:00:00.123456,02134,55555,120"]
    assert first["ok"] and first["event_time"] == dt.datetime(2017, 6, 1, 10, 0, 0, 123456)
    assert first["zipcode"] == "02134" and first["listing_id"] == 55555 and first["price"] == 120
    assert not got[""]["ok"]
    assert not got['2017-06-01 10:00:00,94110,5,"1,250"']["ok"]
    assert got["2017-06-01 10:00:00,94110-1234,5,99"]["ok"]


def test_feed_keeps_ten_oldest_with_price_tie_break(spark):
    start = dt.datetime(2019, 3, 1, 8, 0, 0)
    rows = [(0, i, "94110", Decimal(100 + (11 - i)), start + dt.timedelta(seconds=i)) for i in range(12)]
    rows.append((1, 0, "94110", Decimal("50"), start + dt.timedelta(seconds=3)))
    df = spark.createDataFrame(rows, "partition int, offset bigint, zipcode string, price decimal(12,2), "
                                     "timestamp timestamp")
    feed = bookings.booking_feed(df).orderBy("position").collect()
    assert [r["position"] for r in feed] == list(range(1, 11))
    assert feed[3]["price"] == Decimal("50.00")
    assert feed[0]["label"] == "2019-03-01"
    assert feed[-1]["timestamp"] == start + dt.timedelta(seconds=8)


def test_dedupe_keeps_lowest_position(spark):
    rows = [(1, 7, "94110", Decimal("9"), dt.datetime(2019, 2, 1)),
            (0, 9, "94110", Decimal("9"), dt.datetime(2019, 2, 1)),
            (0, 3, "094110", Decimal("9"), dt.datetime(2019, 2, 1))]
    df = spark.createDataFrame(rows, "partition int, offset bigint, zipcode string, price decimal(12,2), "
                                     "timestamp timestamp")
    got = sorted((r["zipcode"], r["partition"], r["offset"]) for r in bookings.dedupe_bookings(df).collect())
    assert got == [("094110", 0, 3), ("94110", 0, 9)]


def test_links_are_extracted_named_and_filtered(spark):
    html = ('<a href="http://data.example.com/us/ca/oakland/2019-01-05/data/listings.csv.gz">x</a>\n'
            '<a href="http://data.example.com/es/ib/mallorca/2019-01-05/data/reviews.csv.gz">y</a>\n'
            '<a href="https://data.example.com/us/ca/oakland/2019-01-05/data/listings.csv.gz">z</a>\n'
            '<a href="http://data.example.com/us/listings.csv.gz">w</a>')
    pages = spark.createDataFrame([(1, html), (2, None)], "page_id bigint, html string")
    found = links.extract_links(pages)
    assert [r["position"] for r in found.orderBy("position").collect()] == [1, 2, 3]
    named = sorted(r["file_name"] for r in links.name_links(found).collect())
    assert named == ["es_ib_mallorca_2019-01-05_reviews.csv.gz", "us_ca_oakland_2019-01-05_listings.csv.gz"]
    kept = [r["url"] for r in links.filter_links(found, "all").collect()]
    assert kept == ["http://data.example.com/es/ib/mallorca/2019-01-05/data/reviews.csv.gz"]
    assert links.filter_links(found, None).count() == 3


def test_for_zipcode_needs_a_zipcode(spark):
    from staylens.operators.reports import for_zipcode

    report = spark.createDataFrame([(2134, 1), (94110, 2), (None, 3)], "zipcode int, position int")
    assert [r["position"] for r in for_zipcode(report, 2134).collect()] == [1]
    assert for_zipcode(report, None).count() == 0
