"""Quality rules whose cutoffs keep the loss of good documents under control.

Every document gets counts taken from its whole text.  Two base rules reject
texts that are too short or repeat themselves.  Of the rest, a document is
rejected when one of its measures (symbols per word, share of capitals, ...)
exceeds the cutoff for its stratum.

A cutoff comes from documents labelled as good.  The loss at a cutoff is the
share of good documents it rejects; an exact binomial test shows whether the
true loss is below the allowed one.  Cutoffs are tried from the mildest to the
strictest until one fails the test, which needs no correction; the error rate is
divided by the number of measures and strata (Bonferroni).  So with probability
``1 - error`` no stratum loses more than ``max_loss`` of its good documents.  A
stratum with too few labels to show that keeps all its documents.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.words import SPACE, window_hashes, word_hashes
from staylens.llm.workers import prepare_workers
from staylens.session import materialize

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
SYMBOLS = b"#*$%&|<>"
MARKS = b"!?=_~^{}[]\\@"
#: Steps of a measure's grid, over the range 0 to 1.
STEPS = 200

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks", "n_capitals"]
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80


def text_counts(text: bytes) -> tuple[int, ...]:
    """The ``COUNTS`` of one UTF-8 text."""
    bytes_found = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    words = word_hashes(text)
    _, place, times = np.unique(window_hashes(words), return_inverse=True, return_counts=True)
    repeated = np.zeros(len(words), bool)
    for shift in range(5):
        repeated[shift:shift + len(place)] |= times[place] > 1
    return (len(words), int(bytes_found[_STARTS_CHARACTER & ~SPACE].sum()), int(bytes_found[list(SYMBOLS)].sum()),
            len(lines) - len(set(lines)), int(repeated.sum()), int(bytes_found[list(MARKS)].sum()),
            int(bytes_found[ord("A"):ord("Z") + 1].sum()))


def counts_of(text: Column) -> Column:
    """A struct of ``COUNTS`` for a text column; a null text counts as empty."""
    @F.pandas_udf(", ".join(f"{name} long" for name in COUNTS))
    def counted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_counts(bytes(text)) for text in texts], columns=COUNTS, dtype="int64")

    return counted(F.coalesce(text, F.lit("")).cast("binary"))


def base_failed(counts: str = "counts") -> Column:
    """Whether the text has too few words or repeats too many of them."""
    words, repeated = F.col(f"{counts}.n_words"), F.col(f"{counts}.n_repeat_words")
    return (words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * words)


def measures(counts: str = "counts") -> dict[str, Column]:
    """Measures that are high in poor texts, as steps 0 to ``STEPS`` of a share."""
    def share(part: str, whole: str) -> Column:
        ratio = F.col(f"{counts}.{part}") / F.greatest(F.col(f"{counts}.{whole}"), F.lit(1))
        return F.least(F.ceil(ratio * STEPS), F.lit(STEPS)).cast("int")

    return {"symbols": share("n_symbols", "n_words"), "marks": share("n_marks", "n_words"),
            "capitals": share("n_capitals", "word_chars"), "repeated_lines": share("n_dup_lines", "n_words")}


def loss_is_below(rejected: int, total: int, max_loss: float, error: float) -> bool:
    """Exact binomial test that ``rejected`` of ``total`` shows a loss below ``max_loss``.

    The p-value is the chance of so few rejections if the loss were ``max_loss``.
    """
    if total == 0 or rejected >= total * max_loss:
        return False
    log_terms = [math.lgamma(total + 1) - math.lgamma(k + 1) - math.lgamma(total - k + 1)
                 + k * math.log(max_loss) + (total - k) * math.log1p(-max_loss) for k in range(rejected + 1)]
    return math.fsum(map(math.exp, log_terms)) <= error


def choose_cutoff(good: dict[int, int], max_loss: float, error: float) -> int:
    """The lowest safe cutoff for a measure, given how many good documents lie at each step.

    Documents above the cutoff are rejected.  ``STEPS`` rejects none.
    """
    total, rejected, cutoff = sum(good.values()), 0, STEPS
    while cutoff > 0:
        rejected += good.get(cutoff, 0)
        if not loss_is_below(rejected, total, max_loss, error):
            break
        cutoff -= 1
    return cutoff


def fit_cutoffs(counted: DataFrame, labels: DataFrame, max_loss: float = 0.02,
                error: float = 0.05) -> dict[str, dict[str, int]]:
    """Cutoffs ``{stratum: {measure: step}}`` from labelled documents.

    ``counted`` comes from :func:`count_documents`; ``labels`` has ``doc_id`` and
    ``quality`` (1: good).  Documents that the base rules reject are left out, and
    copies of a text count once, as the test needs independent documents.
    What reaches the driver is a histogram per stratum and measure.
    """
    steps = measures()
    good = labels.where("quality = 1").select("doc_id").distinct()
    histogram = (counted.where(~base_failed()).join(good, "doc_id").dropDuplicates(["stratum", "text_hash"])
                 .select("stratum", F.explode(F.array(*(
                     F.struct(F.lit(name).alias("measure"), step.alias("step")) for name, step in steps.items())
                 )).alias("at")).groupBy("stratum", "at.measure", "at.step").count().collect())
    found: dict[str, dict[str, dict[int, int]]] = {}
    for row in histogram:
        found.setdefault(row["stratum"], {}).setdefault(row["measure"], {})[row["step"]] = row["count"]
    tests = len(steps) * max(1, len(found))
    return {stratum: {name: choose_cutoff(good, max_loss / len(steps), error / tests)
                      for name, good in by_measure.items()} for stratum, by_measure in found.items()}


def passes(stratum: Column, cutoffs: dict[str, dict[str, int]], counts: str = "counts") -> Column:
    """Whether a document passes the base rules and every cutoff of its stratum."""
    above = F.lit(False)
    for name, limits in cutoffs.items():
        for measure, step in measures(counts).items():
            if limits.get(measure, STEPS) < STEPS:
                above = above | ((stratum == name) & (step > limits[measure]))
    return ~base_failed(counts) & ~above


def stratum_of(docs: DataFrame) -> Column:
    """Documents are held to the cutoffs of their language; those without one form a stratum."""
    return F.coalesce(docs["lang"], F.lit("")).alias("stratum")


def count_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, stratum, text_hash, counts`` for every row of ``docs``."""
    prepare_workers(docs.sparkSession)
    return docs.select("doc_id", stratum_of(docs), F.xxhash64(docs["text"]).alias("text_hash"),
                       counts_of(docs["text"]).alias("counts"))


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, the counts, ``base_failed`` and ``kept`` for every row of ``docs``.

    A null or empty text has no words and fails the base rules.  Without any
    labels only the base rules reject.  Repeated rows are judged alike.
    """
    counted = materialize(count_documents(docs), "counts")
    cutoffs = fit_cutoffs(counted, labels)
    return counted.select("doc_id", *(f"counts.{name}" for name in COUNTS[:5]), base_failed().alias("base_failed"),
                          passes(F.col("stratum"), cutoffs).alias("kept"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns as they are.

    The texts are read twice and never shuffled: once to fit the cutoffs, once to filter.
    """
    cutoffs = fit_cutoffs(count_documents(docs), labels)
    judged = docs.select(F.struct("*").alias("row"), stratum_of(docs), counts_of(docs["text"]).alias("counts"))
    return judged.where(passes(F.col("stratum"), cutoffs)).select("row.*")
