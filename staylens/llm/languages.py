"""Languages by the nearest centroid of letter-trigram vectors.

A text becomes a vector of hashed byte trigrams of its letters, weighted by how few
documents have each (TF-IDF) and scaled to length 1.  The vectors of each language
are clustered, and a text gets the language of the centroid it has the largest cosine
with.  A text that is further from that centroid than nearly all texts it was made
from is flagged as an outlier: probably none of the known languages.

Document frequencies come from all labelled documents.  The centroids are fitted to a
bounded sample per language, in one task per language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.workers import prepare_workers

BUCKETS = 4096
CENTROIDS = 4
#: Expected number of documents per language that centroids are fitted to.
SAMPLE_PER_LANGUAGE = 500
#: Share of a centroid's own texts that lie beyond its reach.
OUTLIERS = 0.005
BLOCK = 1 << 20
UNKNOWN = "und"
_LETTERS = bytes(b if chr(b).isalpha() or b > 127 else 32 for b in range(256))


def trigram_counts(text: str) -> np.ndarray:
    """Counts of the text's hashed trigrams; case, digits and punctuation are ignored."""
    data = np.frombuffer(b" " + b" ".join(text.lower().encode().translate(_LETTERS).split()) + b" ", np.uint8)
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, max(0, len(data) - 2), BLOCK):
        part = data[start:start + BLOCK + 2].astype(np.uint32)
        codes = (part[:-2] << 16 | part[1:-1] << 8 | part[2:]) * np.uint32(2654435761)
        counts += np.bincount(codes >> np.uint32(20), minlength=BUCKETS)
    return counts


def weighted_vector(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """The TF-IDF vector of length 1, or zeros if nothing is known of the trigrams."""
    vector = np.log1p(counts) * rarity
    length = np.linalg.norm(vector)
    return vector / length if length else vector


def trigram_rarity(texts: DataFrame) -> np.ndarray:
    """The weight of each trigram bucket, from the documents of ``texts`` that have it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        having, documents = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                having += trigram_counts(text.as_py() or "") > 0
                documents += 1
        yield pa.RecordBatch.from_arrays([pa.array(range(BUCKETS + 1)), pa.array([*having.tolist(), documents])],
                                         names=["bucket", "documents"])

    rows = texts.select("text").mapInArrow(count, "bucket long, documents long").groupBy("bucket").sum("documents").collect()
    totals = np.zeros(BUCKETS + 1)
    for bucket, documents in rows:
        totals[bucket] = documents
    return np.log((1 + totals[-1]) / (1 + totals[:-1])) + 0.01


def cluster(vectors: np.ndarray, count: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of length 1 by spherical k-means, and each one's reach as a smallest cosine."""
    rng = np.random.default_rng(seed)
    centroids = vectors[rng.choice(len(vectors), min(count, len(vectors)), replace=False)]
    for _ in range(20):
        nearest = np.argmax(vectors @ centroids.T, axis=1)
        sums = np.stack([vectors[nearest == k].sum(axis=0) for k in range(len(centroids))])
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, lengths, out=centroids.copy(), where=lengths > 0)
    cosines = vectors @ centroids.T
    nearest = np.argmax(cosines, axis=1)
    reach = [np.quantile(cosines[nearest == k, k], OUTLIERS) if (nearest == k).any() else 1.0 for k in range(len(centroids))]
    return centroids, np.array(reach)


def fit_languages(labelled: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """``(languages, centroids, reaches, rarity)`` from ``doc_id, text, lang``.

    Rows with a null language or no letters are left out.  The sample is chosen by a
    hash of the id, so it does not depend on how the rows are stored.
    """
    prepare_workers(labelled.sparkSession)
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    rarity = trigram_rarity(usable)
    spread = 1_000_000
    shares = {row["lang"]: SAMPLE_PER_LANGUAGE / row["count"] for row in usable.groupBy("lang").count().collect()}
    chosen = F.lit(False)
    for lang, share in shares.items():
        chosen = chosen | ((F.col("lang") == lang) & (F.pmod(F.xxhash64("doc_id"), F.lit(spread)) < share * spread))

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "text"])
        vectors = np.stack([weighted_vector(trigram_counts(text), rarity) for text in rows["text"]])
        centroids, reach = cluster(vectors, CENTROIDS)
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centroid": list(centroids), "reach": reach})

    fitted = (usable.where(chosen).select("lang", "doc_id", "text").dropDuplicates(["lang", "doc_id"]).groupBy("lang")
              .applyInPandas(fit, "lang string, centroid array<double>, reach double").orderBy("lang", "reach").collect())
    return ([row["lang"] for row in fitted], np.array([row["centroid"] for row in fitted]).reshape(-1, BUCKETS),
            np.array([row["reach"] for row in fitted]), rarity)


def predict_languages(docs: DataFrame, model: tuple[list[str], np.ndarray, np.ndarray, np.ndarray]) -> DataFrame:
    """``docs`` with a struct ``language``: ``lang_pred``, ``score`` (the cosine) and ``outlier``.

    A text that is null or has no letters is ``und`` with score 0, as is every text
    if the model knows no language.  Only the text is looked at.
    """
    prepare_workers(docs.sparkSession)
    languages, centroids, reaches, rarity = docs.sparkSession.sparkContext.broadcast(model).value

    @F.pandas_udf("lang_pred string, score double, outlier boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            cosines = centroids @ weighted_vector(trigram_counts(text), rarity)
            best = int(np.argmax(cosines))
            rows.append((languages[best], float(min(1.0, max(0.0, cosines[best]))), bool(cosines[best] < reaches[best])))
        return pd.DataFrame(rows, columns=["lang_pred", "score", "outlier"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("outlier"))
    if not languages:
        return docs.withColumn("language", unknown)
    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.withColumn("language", F.when(readable, predict(F.coalesce("text", F.lit("")))).otherwise(unknown))


def is_held_out(doc_id: str = "doc_id"):
    """Documents kept out of fitting, to measure the accuracy on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def label_languages(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score, outlier`` for every row, fitted to the rows not held out."""
    rows = docs.select("doc_id", "text", "lang", is_held_out().alias("held_out"))
    model = fit_languages(rows.where(~F.col("held_out") & F.col("doc_id").isNotNull()))
    return (predict_languages(rows.select("doc_id", "held_out", "text"), model)
            .select("doc_id", "held_out", "language.*"))
