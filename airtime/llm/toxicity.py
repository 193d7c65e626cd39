"""Toxicity scoring by multiple-instance learning.

Labels say whether a document is toxic, not where. Each sentence gets a probability from its words, and the
document's probability is the noisy-or of its sentences: one toxic sentence is enough. Fitting this to
document labels teaches the sentence scores, which then locate the offending sentences.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.llm.common import LETTERS_AND_DIGITS, hashed, sample_per_label, utf8

#: Labelled documents per class that the model is fitted on.
TRAINING_DOCS = 3_000
_SENTENCES = bytes(10 if b in b".!?\n" else LETTERS_AND_DIGITS[b] for b in range(256))


def sentence_words(text: bytes) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Hashed words in lower case, the first word of each sentence, and the piece of the text each sentence is."""
    words, starts, pieces = [], [], []
    for piece, sentence in enumerate(text.decode().lower().encode().translate(_SENTENCES).split(b"\n")):
        if own := sentence.split():
            starts.append(len(words))
            pieces.append(piece)
            words += own
    return hashed(words), np.array(starts, np.int64), pieces


def _distinct(sentences: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word once per sentence."""
    order = np.lexsort((words, sentences))
    sentences, words = sentences[order], words[order]
    first = np.ones(len(words), bool)
    first[1:] = (sentences[1:] != sentences[:-1]) | (words[1:] != words[:-1])
    return sentences[first], words[first]


@dataclass
class SentenceModel:
    """Weights of the hashed words that matter (sorted by hash) and a bias; a sentence's logit is their sum."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def logits(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        out = np.full(len(starts), self.bias)
        if len(self.words) and len(words):
            place = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
            known = np.flatnonzero(self.words[place] == words)
            sentences, places = _distinct(np.searchsorted(starts, known, "right") - 1, place[known])
            np.add.at(out, sentences, self.weights[places])
        return out


def noisy_or(logits: np.ndarray) -> float:
    """The probability that at least one sentence is toxic; 0 without sentences."""
    return float(-np.expm1(-np.logaddexp(0, logits).sum()))


def fit_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 label: str = "toxic", docs_per_class: int = TRAINING_DOCS, least_docs: int = 10,
                 steps: int = 300, rate: float = 0.1, sparsity: float = 1e-4) -> SentenceModel:
    """Fit sentence scores to document labels (0 or 1); documents without text or label are ignored.

    The fit runs on the driver over a sample of about ``docs_per_class`` whole documents of each class, as
    hashed words. Words found in fewer than ``least_docs`` of them are not used, and an absolute penalty
    (``sparsity``) removes those that do not help. The labels are sampled before they meet
    the documents, so the broadcast side has two times ``docs_per_class`` rows at most.
    """
    @F.arrow_udf("struct<words:binary,starts:binary>")
    def features(texts: pa.Array) -> pa.Array:
        found = [sentence_words(value)[:2] for value in utf8(texts)]
        return pa.StructArray.from_arrays([pa.array([x[0].tobytes() for x in found], pa.binary()),
                                           pa.array([x[1].tobytes() for x in found], pa.binary())], ["words", "starts"])

    known = labels.where(F.col(label).isin(0, 1)).select(F.col(doc_id).alias("_doc"), F.col(label).alias("label"))
    chosen = F.broadcast(sample_per_label(known, "label", docs_per_class))
    texts = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("text")).where("text is not null")
    rows = (texts.join(chosen, F.col("_id") == F.col("_doc")).select("label", features("text").alias("f")).select("label", "f.*").collect())
    return _fit([(r["label"], np.frombuffer(r["words"], np.uint64), np.frombuffer(r["starts"], np.int64)) for r in rows
                 if r["words"]], least_docs, steps, rate, sparsity)


def _fit(rows: list[tuple[int, np.ndarray, np.ndarray]], least_docs: int, steps: int, rate: float,
         sparsity: float) -> SentenceModel:
    """Minimise the class-balanced log loss of the noisy-or by adaptive gradient steps."""
    if len({r[0] for r in rows}) < 2:
        return SentenceModel(np.empty(0, np.uint64), np.empty(0), -8.0)
    labels = np.array([r[0] for r in rows], float)
    vocabulary, found = np.unique(np.concatenate([np.unique(r[1]) for r in rows]), return_counts=True)
    vocabulary = vocabulary[found >= least_docs]
    sentences = np.array([len(r[2]) for r in rows])
    document_of, first = np.repeat(np.arange(len(rows)), sentences), np.cumsum([0, *sentences[:-1]])
    sentence_of = np.repeat(np.arange(len(document_of)), np.concatenate([np.diff(np.append(r[2], len(r[1]))) for r in rows]))
    words = np.concatenate([r[1] for r in rows])
    known = np.isin(words, vocabulary)
    sentence_of, words = _distinct(sentence_of[known], np.searchsorted(vocabulary, words[known]))
    balance = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean())) / len(rows)

    weights, bias = np.zeros(len(vocabulary)), -6.0
    momentum, scale = np.zeros(len(vocabulary) + 1), np.zeros(len(vocabulary) + 1)
    for step in range(1, steps + 1):
        logits = np.bincount(sentence_of, weights[words], len(document_of)) + bias
        total = np.add.reduceat(np.logaddexp(0, logits), first)
        pull = np.where(labels == 1, -1 / np.expm1(np.clip(total, 1e-6, 500)), 1.0) * balance
        slope = pull[document_of] / (1 + np.exp(-np.clip(logits, -500, 500)))
        gradient = np.append(np.bincount(words, slope[sentence_of], len(weights)), slope.sum())
        momentum = 0.9 * momentum + 0.1 * gradient
        scale = 0.99 * scale + 0.01 * gradient ** 2
        pace = rate / (np.sqrt(scale / (1 - 0.99 ** step)) + 1e-6)
        move = pace * momentum / (1 - 0.9 ** step)
        weights, bias = weights - move[:-1], bias - move[-1]
        weights = np.sign(weights) * np.maximum(0, np.abs(weights) - sparsity * pace[:-1])
    used = weights != 0
    return SentenceModel(vocabulary[used], weights[used], float(bias))


def score_toxicity(docs: DataFrame, model: SentenceModel, text: str = "text", out: str = "toxicity",
                   offending: float = 0.5) -> DataFrame:
    """Add the struct ``out``: ``score`` (0 to 1) and ``sentences``, those whose own probability reaches ``offending``.

    A sentence comes with its number among the pieces between sentence ends and its score. Texts without words,
    null ones included, score 0. Every row returns once; a column already named ``out`` is replaced.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<score:double,sentences:array<struct<number:int,score:double>>>")
    def score(texts: pa.Array) -> pa.Array:
        scores, located = [], []
        least = np.log(offending / (1 - offending))
        for value in utf8(texts):
            words, starts, pieces = sentence_words(value)
            logits = known.value.logits(words, starts)
            scores.append(noisy_or(logits))
            located.append([{"number": pieces[i], "score": float(1 / (1 + np.exp(-logits[i])))}
                            for i in np.flatnonzero(logits >= least)])
        return pa.StructArray.from_arrays(
            [pa.array(scores, pa.float64()),
             pa.array(located, pa.list_(pa.struct([("number", pa.int32()), ("score", pa.float64())])))], ["score", "sentences"])

    return docs.withColumn(out, score(F.col(text)))
