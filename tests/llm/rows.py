"""Small document tables for the tests.  All texts are made up."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, counts int"

#: Null, empty and blank texts, null ids and sources, repeated rows and ids, and
#: extra columns whose names operators use themselves.
ODD_ROWS = [
    (1, None, "en", "a", None, "x", 1), (2, "", "en", "a", 0, "x", 1), (3, " \n\t ", None, "b", 4, None, None),
    (4, "one", "en", None, 3, "x", 1), (5, "Été à Öl 漢字 \U0001f600", "fr", "b", 12, "x", 1),
    (6, "same words here " * 30, "en", "a", 480, "x", 1), (6, "same words here " * 30, "en", "a", 480, "x", 1),
    (6, "other text under a used id", "en", "a", 26, "x", 1), (None, "no id", "de", None, 5, "x", 1),
    (None, None, None, None, None, None, None),
]


def odd_documents(spark):
    return spark.createDataFrame(ODD_ROWS, SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
