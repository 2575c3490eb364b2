"""Listings beside their competitors, against a plain loop over all pairs."""

from __future__ import annotations

import random
from decimal import Decimal
from statistics import mean, median

from staylens.operators.competition import compare_with_competitors, with_bookings


def by_pairs(listings):
    for own in listings:
        others = [o for o in listings if o[0] != own[0] and None is not own[1] == o[1] and own[2] == o[2]]
        prices = [o[3] for o in others if o[3] is not None]
        yield (*own[:4], len(others), sum(own[3] is not None and p < own[3] for p in prices),
               float(median(prices)) if prices else None, *own[4:], mean(o[4] for o in others) if others else None)


def test_every_group_size_with_ties_and_unknown_values(spark):
    random.seed(3)
    listings = [(i, random.choice([None, *range(12)]), random.choice([None, 1, 2]), random.choice([None, *map(Decimal, range(5))]),
                 random.randrange(4), i) for i in range(150)]
    rows = spark.createDataFrame(listings, "id bigint, zipcode int, bedrooms int, price decimal(12,2), bookings bigint, revenue bigint")
    got = {tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in compare_with_competitors(rows).collect()}
    assert got == {tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in by_pairs(listings)}


def test_listings_without_bookings_earned_nothing(spark):
    listings = spark.createDataFrame([(1,), (2,)], "id bigint")
    booked = spark.createDataFrame([(1, 50), (1, 70), (9, 10)], "listing_id bigint, price int")
    assert {tuple(row) for row in with_bookings(listings, booked).collect()} == {(1, 2, 120), (2, 0, 0)}
