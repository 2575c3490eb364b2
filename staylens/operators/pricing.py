"""Pricing model: least-squares feature weights and price suggestions.

The model fits ``price = intercept + b1*bedrooms + b2*accommodates +
b3*number_of_reviews`` over each listing's latest observation.  Ordinary least
squares needs only the normal equations, whose sums (``X'X`` and ``X'y``) are
one distributed aggregate; the 4x4 system is solved on the driver.  No row is
collected.

A suggestion for a listing starts from its comparables — the other listings of
the same zipcode, property type and bedroom count — and corrects their mean
price for differences in capacity and reviews with the learned weights.  A
listing without comparables gets the model's prediction.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.history import latest_rows

FEATURES = ["bedrooms", "accommodates", "number_of_reviews"]
TERMS = ["intercept", *FEATURES]


def latest_listing_rows(clean: DataFrame) -> DataFrame:
    """Each listing's latest clean row with the model's columns."""
    return latest_rows(clean, ["zipcode", "property_type", *FEATURES, "market"])


def model_rows(latest: DataFrame, *extra: str) -> DataFrame:
    """Rows with a price and every feature, as doubles, and any ``extra`` columns."""
    known = latest.where(F.col("price").isNotNull())
    for c in FEATURES:
        known = known.where(F.col(c).isNotNull())
    return known.select(F.col("price").cast("double").alias("y"),
                        *[F.col(c).cast("double").alias(c) for c in FEATURES], *extra)


def normal_equations(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """``X'X`` and ``X'y`` of the model rows, from one aggregate."""
    xs = [F.lit(1.0), *[F.col(c) for c in FEATURES]]
    sums = [F.sum(a * b) for i, a in enumerate(xs) for b in xs[i:]]
    sums += [F.sum(a * F.col("y")) for a in xs]
    values = [v if v is not None else 0.0 for v in rows.agg(*sums).first()]
    k = len(xs)
    xtx = np.zeros((k, k))
    pos = 0
    for i in range(k):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = values[pos]
            pos += 1
    return xtx, np.array(values[pos:])


def solve_weights(xtx: np.ndarray, xty: np.ndarray) -> list[float | None]:
    """Least-squares weights; a rank-deficient system gets the minimum-norm
    solution, and no rows at all give no weights (NULL)."""
    if xtx[0, 0] == 0:
        return [None] * len(xty)
    weights, *_ = np.linalg.lstsq(xtx, xty, rcond=None)
    return [float(w) for w in weights]


def feature_weights(spark: SparkSession, clean: DataFrame) -> DataFrame:
    """One row per term with its least-squares weight."""
    xtx, xty = normal_equations(model_rows(latest_listing_rows(clean)))
    weights = solve_weights(xtx, xty)
    return spark.createDataFrame(list(zip(TERMS, weights)), "term string, weight double")


def backtest(rows: DataFrame) -> DataFrame:
    """Errors of the model, per market, on listings that it was not fitted to.

    ``rows`` comes from :func:`model_rows` with ``id`` and ``market`` and is read
    twice.  Listings whose id is divisible by 5 are held out.  ``baseline_mae`` is
    the error of predicting the fitted listings' mean price everywhere; the model
    is of use where its own ``mae`` is clearly lower.
    """
    held_out = F.col("id") % 5 == 0
    xtx, xty = normal_equations(rows.where(~held_out))
    weights = solve_weights(xtx, xty)
    mean = float(xty[0] / xtx[0, 0]) if xtx[0, 0] else None
    predicted = F.lit(weights[0]).cast("double")
    for weight, feature in zip(weights[1:], FEATURES):
        predicted = predicted + F.lit(weight).cast("double") * F.col(feature)
    error = F.col("y") - predicted
    return (rows.where(held_out).groupBy("market")
            .agg(F.count(F.lit(1)).alias("listings"), F.avg(F.abs(error)).alias("mae"),
                 F.sqrt(F.avg(error * error)).alias("rmse"),
                 F.avg(F.abs(F.col("y") - F.lit(mean).cast("double"))).alias("baseline_mae")))


def recommend_prices(latest: DataFrame, weights: dict[str, float]) -> DataFrame:
    """A suggested nightly price for every listing with known features.

    Comparables are the other listings of the same (zipcode, property type,
    bedrooms); their mean price is shifted by the weights times the listing's
    difference from their mean capacity and review count.
    """
    weights = {term: (value or 0.0) for term, value in weights.items()}
    b_acc, b_rev = weights["accommodates"], weights["number_of_reviews"]
    rows = latest.where(F.col("price").isNotNull() & F.col("accommodates").isNotNull()
                        & F.col("number_of_reviews").isNotNull())
    group = ["zipcode", "property_type", "bedrooms"]
    stats = rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("price").cast("double")).alias("sum_price"),
        F.sum("accommodates").alias("sum_acc"), F.sum("number_of_reviews").alias("sum_rev"))
    # One stats row per group; a group with a large share of listings is split
    # by adaptive skew-join handling.
    # An unknown zipcode is no place: such listings have no comparables.
    same_group = [F.col("r.zipcode") == F.col("s.zipcode")]
    same_group += [F.col(f"r.{g}").eqNullSafe(F.col(f"s.{g}")) for g in group[1:]]
    joined = rows.alias("r").join(stats.where(F.col("zipcode").isNotNull()).alias("s"), same_group, "left")
    others = F.coalesce(F.col("n"), F.lit(1)) - 1
    comp_price = F.try_divide(F.col("sum_price") - F.col("r.price").cast("double"), others)
    comp_acc = F.try_divide(F.col("sum_acc") - F.col("r.accommodates"), others)
    comp_rev = F.try_divide(F.col("sum_rev") - F.col("r.number_of_reviews"), others)
    adjusted = (comp_price + F.lit(b_acc) * (F.col("r.accommodates") - comp_acc)
                + F.lit(b_rev) * (F.col("r.number_of_reviews") - comp_rev))
    model = (F.lit(weights["intercept"])
             + F.lit(weights["bedrooms"]) * F.coalesce(F.col("r.bedrooms"), F.lit(0))
             + F.lit(b_acc) * F.col("r.accommodates") + F.lit(b_rev) * F.col("r.number_of_reviews"))
    suggestion = F.when(others > 0, adjusted).otherwise(model)
    return joined.select(
        "r.id", "r.zipcode", "r.property_type", "r.bedrooms", "r.accommodates",
        "r.number_of_reviews", F.col("r.price").alias("price"),
        others.cast("bigint").alias("comparables"),
        F.round(F.greatest(suggestion, F.lit(0.0)), 2).alias("recommended_price"))
