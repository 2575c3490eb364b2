"""Languages: accuracy on held-out documents, rejection and odd rows."""

from __future__ import annotations

import zlib

from rows import no_documents, odd_documents

from staylens.llm.languages import fit_languages, label_languages, predict_languages


def test_held_out_accuracy(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    truth = {row.doc_id: row.lang for row in docs.select("doc_id", "lang").collect()}
    rows = label_languages(docs).collect()
    assert len(rows) == len(truth)
    assert all(row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows)
    held = [row for row in rows if row.held_out]
    assert sum(row.lang_pred == truth[row.doc_id] for row in held) >= 0.98 * len(held)
    assert all(0 <= row.score <= 1 for row in rows)


def test_unlike_text_is_an_outlier(spark, sf_mid):
    model = fit_languages(spark.read.parquet(f"{sf_mid}/documents.parquet"))
    texts = spark.createDataFrame([("ζωή και γλώσσα των ανθρώπων στην πόλη",), ("1234 !!",)], "text string")
    greek, digits = (row.language for row in predict_languages(texts, model).collect())
    assert greek.outlier and greek.score < 0.2
    assert (digits.lang_pred, digits.score) == ("und", 0.0)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    more = spark.createDataFrame([(100 + i, "plain words", "en", "a", 0, None, None) for i in range(9)], docs.schema)
    rows = {(row.doc_id, row.lang_pred == "und") for row in label_languages(docs.union(more)).collect()}
    assert {(1, True), (2, True), (3, True), (4, False), (5, False), (None, True)} <= rows
    assert label_languages(no_documents(spark)).collect() == []
