"""Quality rules with risk-controlled thresholds.

Each rule rejects documents in which some measure is above a cutoff. Cutoffs are chosen per stratum (such as a
language) on documents labelled good: one after the other, the rules are tightened from lenient to strict while an
exact binomial test shows that all of them together reject at most a stated share of good documents. Testing in an
order that does not depend on the stratum's own documents and stopping at the first failure needs no correction
along the order; the error level is divided by the number of strata. With the stated confidence, the cutoffs of
every stratum then respect the limit.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.llm.common import hashed, stored, utf8, window_hashes

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
#: Measure over measure, with cutoffs from lenient to strict.
RULES = {
    "symbols per word": ("n_symbols", "n_words", (3.0, 2.0, 1.5, 1.0, 0.7, 0.5, 0.3, 0.2, 0.1, 0.05)),
    "repeated lines": ("n_dup_lines", "n_lines", (0.8, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1)),
    "repeated words": ("n_repeat_words", "n_words", (0.5, 0.4, 0.3, 0.2, 0.1, 0.05)),
    "word length": ("word_chars", "n_words", (40.0, 25.0, 18.0, 14.0, 12.0, 10.0, 9.0, 8.0)),
}
LEAST_WORDS = 50
FALSE_REJECTIONS = 0.01
CONFIDENCE = 0.95


def measure(text: bytes) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one text; words are separated by ASCII white space."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeated = np.zeros(len(words), bool)
    if len(words) > 3:
        windows = window_hashes(hashed(words), 3)
        _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
        twice = counts[which] > 1
        for k in range(3):
            repeated[k:k + len(twice)] |= twice
    return (len(words), len(b"".join(words).decode()), len(text) - len(text.translate(None, b"#*$%&|<>")),
            len(lines), len(lines) - len(set(lines)), int(repeated.sum()))


def measure_quality(docs: DataFrame, text: str = "text", out: str = "measures") -> DataFrame:
    """Add the struct ``out`` with the ``MEASURES`` of each whole text; null reads as empty."""
    @F.arrow_udf("struct<" + ",".join(f"{name}:bigint" for name in MEASURES) + ">")
    def measures(texts: pa.Array) -> pa.Array:
        rows = np.array([measure(value) for value in utf8(texts)], np.int64).reshape(-1, len(MEASURES))
        return pa.StructArray.from_arrays([pa.array(c) for c in rows.T.copy()], list(MEASURES))

    return docs.withColumn(out, measures(F.col(text)))


def fails_basics(measures: str = "") -> Column:
    """Texts of fewer than 50 words, and those with more than half their words in repeated passages."""
    at = f"{measures}." if measures else ""
    return (F.col(f"{at}n_words") < LEAST_WORDS) | (100 * F.col(f"{at}n_repeat_words") > 50 * F.col(f"{at}n_words"))


def at_most(rejected: int, good: int, share: float) -> float:
    """The chance of at most ``rejected`` of ``good`` rejections if the true share is ``share`` (exact binomial)."""
    if good == 0:
        return 1.0
    terms = [math.lgamma(good + 1) - math.lgamma(k + 1) - math.lgamma(good - k + 1)
             + k * math.log(share) + (good - k) * math.log1p(-share) for k in range(rejected + 1)]
    return min(1.0, float(np.exp(np.logaddexp.reduce(terms))))


def choose_cutoffs(holdout: DataFrame, stratum: str, good: str, rules: dict = RULES,
                   false_rejections: float = FALSE_REJECTIONS, confidence: float = CONFIDENCE) -> DataFrame:
    """``stratum``, ``rule``, ``cutoff`` for every certified rule, from measured documents with labels.

    ``good`` is a boolean column; null and false rows are not counted. The rules share ``false_rejections``. Steps
    that reject the fewest good documents of the other strata come first, so a rule that suits the texts badly does
    not hold up the rest. A stratum with too few good documents to prove anything gets no row: with the default
    limits and four strata, fewer than 436.
    """
    first = [F.lit(len(cutoffs)) - sum(F.coalesce(F.col(above) > c * F.col(below), F.lit(False)).cast("int") for c in cutoffs)
             for above, below, cutoffs in rules.values()]
    counted = stored(holdout.where(F.col(good)).groupBy(F.col(stratum).alias("stratum"), *(c.alias(f"first{i}") for i, c in enumerate(first)))
                     .agg(F.count(F.lit(1)).alias("good")), "quality-counts")
    steps = sorted(((i, k) for i, (_, _, cutoffs) in enumerate(rules.values()) for k in range(len(cutoffs))),
                   key=lambda step: (step[1] + 1) / len(list(rules.values())[step[0]][2]))
    rejected_by = [F.coalesce(F.sum(F.when(F.col(f"first{i}") <= k, F.col("good"))), F.lit(0)) for i, k in steps]
    everywhere = list(counted.agg(*rejected_by).first())
    level = (1 - confidence) / max(1, counted.select("stratum").distinct().count())

    def certify(own: pd.DataFrame) -> pd.DataFrame:
        count = own["good"].to_numpy()
        rejects = [own[f"first{i}"].to_numpy() <= k for i, k in steps]
        elsewhere = [total - count[mask].sum() for total, mask in zip(everywhere, rejects)]
        rejected, reached = np.zeros(len(own), bool), {}
        for at in np.argsort(elsewhere, kind="stable"):
            rejected |= rejects[at]
            if at_most(int(count[rejected].sum()), int(count.sum()), false_rejections) > level:
                break
            rule, cutoff = steps[at]
            reached[rule] = cutoff
        out = [(own["stratum"].iloc[0], rule, cutoffs[reached[i]]) for i, (rule, (_, _, cutoffs)) in enumerate(rules.items()) if i in reached]
        return pd.DataFrame(out, columns=["stratum", "rule", "cutoff"])

    kind = counted.schema["stratum"].dataType.simpleString()
    return counted.groupBy("stratum").applyInPandas(certify, f"stratum {kind}, rule string, cutoff double")


def judge_quality(measured: DataFrame, cutoffs: DataFrame, stratum: str, rules: dict = RULES,
                  out: str = "failed_rules") -> DataFrame:
    """Add ``out``: the certified rules that a measured document breaks, sorted; empty for a stratum without cutoffs."""
    by_stratum = cutoffs.groupBy(F.col("stratum").alias("_stratum")).agg(
        *(F.max(F.when(F.col("rule") == rule, F.col("cutoff"))).alias(f"_cut{i}") for i, rule in enumerate(rules)))
    broken = [F.when(F.col(above) > F.col(f"_cut{i}") * F.col(below), F.lit(rule))
              for i, (rule, (above, below, _)) in enumerate(rules.items())]
    return (measured.join(by_stratum, F.col(stratum).eqNullSafe(F.col("_stratum")), "left")
            .withColumn(out, F.array_sort(F.array_compact(F.array(*broken))))
            .drop("_stratum", *(f"_cut{i}" for i in range(len(rules)))))
