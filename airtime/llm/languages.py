"""Language identification with bit-sliced Bloom filters of character n-grams.

One table of bit masks holds the filters of all languages side by side: bit ``l`` of a slot belongs to
language ``l``. Looking up an n-gram reads two slots and returns, as one mask, every language that contains
it. Per language the hits over a whole text are counted and corrected for the filter's false positives; the
largest corrected share decides.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.llm.common import LETTERS_AND_DIGITS, is_held_out, sample_per_label, stored, utf8

GRAM_BYTES = 5
SLOT_BITS = 20
#: Labelled documents per language that the filters are built from.
TRAINING_DOCS = 5_000
#: An n-gram belongs to a language if it makes up at least this share of the language's n-grams.
LEAST_SHARE = 2e-6
UNDETERMINED = "und"
#: A language with fewer held-out documents has no least score, so that no document labelled with it is rejected.
JUDGED_DOCS = 20
#: So many n-grams more are taken to be known in any text when scores are judged: a few unknown ones prove nothing.
GRAMS_IN_DOUBT = 9

_DIGITS_OUT = bytes(32 if 48 <= b <= 57 else LETTERS_AND_DIGITS[b] for b in range(256))


def grams(text: str) -> np.ndarray:
    """A code for each run of five bytes of the text in lower case, with one space between words."""
    data = np.frombuffer(b" " + b" ".join(text.lower().encode().translate(_DIGITS_OUT).split()).ljust(GRAM_BYTES - 1) + b" ",
                         np.uint8).astype(np.uint64)
    count = len(data) - GRAM_BYTES + 1
    return sum((data[k:k + count] << np.uint64(8 * k) for k in range(1, GRAM_BYTES)), data[:count])


def slots(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two slots of each n-gram."""
    mixed = codes * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(64 - SLOT_BITS)).astype(np.int64), (mixed >> np.uint64(8)).astype(np.int64) & ((1 << SLOT_BITS) - 1)


@dataclass
class LanguageFilters:
    """Languages (most frequent first), their masks by slot in words of 64 languages, and false-positive rates."""

    languages: list[str]
    masks: np.ndarray
    false_rates: np.ndarray

    def shares(self, codes: np.ndarray) -> np.ndarray:
        """For each language, the share of a text's n-grams it contains, corrected for false positives."""
        first, second = slots(codes)
        hits = np.empty(len(self.languages))
        for word, table in enumerate(self.masks):
            both = table[first] & table[second]
            for bit in range(min(64, len(self.languages) - 64 * word)):
                hits[64 * word + bit] = np.count_nonzero(both & np.uint64(1 << bit))
        return np.clip((hits / len(first) - self.false_rates) / (1 - self.false_rates), 0, 1)

    def decide(self, text: str | None) -> tuple[str, float, int]:
        """Language, score and number of n-grams."""
        if not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, 0
        shares = self.shares(codes := grams(text))
        best = int(shares.argmax())
        return self.languages[best], float(shares[best]), len(codes)


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang",
                  docs_per_language: int = TRAINING_DOCS, least_share: float = LEAST_SHARE) -> LanguageFilters:
    """Build the filters from labelled documents; rows without text or label are ignored.

    N-grams are counted on the executors over a sample of about ``docs_per_language`` whole documents of
    each language. The driver receives one mask per used slot, at most 2^20 for 64 languages.
    """
    known = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(lang).alias("lang"), F.col(text).alias("text"))
    languages = [r[0] for r in known.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()]
    if not languages:
        return LanguageFilters([UNDETERMINED], np.zeros((1, 1 << SLOT_BITS), np.uint64), np.zeros(1))

    def count_grams(batches):
        for batch in batches:
            labels = np.array(batch.column("lang").to_pylist())
            texts = batch.column("text")
            for label in np.unique(labels):
                for part in np.array_split(at := np.flatnonzero(labels == label), len(at) // 500 + 1):
                    codes, counts = np.unique(np.concatenate([grams(texts[int(i)].as_py()) for i in part]), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([label] * len(codes)), pa.array(codes.view(np.int64)),
                                                      pa.array(counts, pa.int64())], ["lang", "gram", "n"])

    counted = stored(sample_per_label(known, "lang", docs_per_language)
                     .mapInArrow(count_grams, "lang string, gram bigint, n bigint")
                     .groupBy("lang", "gram").agg(F.sum("n").alias("n")), "language-grams")
    totals = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    common = counted.join(totals, "lang").where((F.col("n") > 1) & (F.col("n") >= F.col("total") * F.lit(least_share)))
    bit_of = {language: i for i, language in enumerate(languages)}

    def to_slots(batches):
        for batch in batches:
            index = np.array([bit_of[x] for x in batch.column("lang").to_pylist()], np.int64)
            pair = slots(batch.column("gram").to_numpy(zero_copy_only=False).view(np.uint64))
            bits = np.left_shift(np.uint64(1), (index % 64).astype(np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.tile(index // 64, 2)), pa.array(np.concatenate(pair)),
                                              pa.array(np.tile(bits, 2))], ["word", "slot", "bits"])

    used = (common.select("lang", "gram").mapInArrow(to_slots, "word bigint, slot bigint, bits bigint")
            .groupBy("word", "slot").agg(F.bit_or("bits").alias("bits")).toArrow())
    masks = np.zeros((-(-len(languages) // 64), 1 << SLOT_BITS), np.uint64)
    masks[used["word"].to_numpy(), used["slot"].to_numpy()] = used["bits"].to_numpy().view(np.uint64)
    fill = np.array([np.count_nonzero(masks[i // 64] & np.uint64(1 << (i % 64))) for i in range(len(languages))])
    return LanguageFilters(languages, masks, (fill / (1 << SLOT_BITS)) ** 2)


def identify_language(docs: DataFrame, filters: LanguageFilters, text: str = "text", out: str = "language") -> DataFrame:
    """Add the struct ``out``: ``lang``, ``score``, the corrected share of the text's n-grams known in it, and ``grams``, their number.

    A null text and one without a letter are ``und`` with score 0. Between equal shares, the language with more
    training documents wins. Every row returns once; a column already named ``out`` is replaced.
    """
    known = docs.sparkSession.sparkContext.broadcast(filters)

    @F.arrow_udf("struct<lang:string,score:double,grams:bigint>")
    def identify(texts: pa.Array) -> pa.Array:
        found = [known.value.decide(value.decode()) for value in utf8(texts)]
        return pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.string()),
                                           pa.array([x[1] for x in found], pa.float64()),
                                           pa.array([x[2] for x in found], pa.int64())], ["lang", "score", "grams"])

    # A filter on the result would otherwise run the function a second time.
    return docs.withColumn(out, identify.asNondeterministic()(F.col(text)))


def _at_best(found: str) -> Column:
    """The score if some unknown n-grams were known after all."""
    n = F.col(f"{found}.grams")
    return (F.col(f"{found}.score") * n + GRAMS_IN_DOUBT) / (n + GRAMS_IN_DOUBT)


def least_scores(held_out: DataFrame, filters: LanguageFilters, text: str = "text", lang: str = "lang") -> dict[str, float]:
    """For each language with enough labelled documents, two fifths of their median score.

    Takes documents that the filters were not built from. One row per language reaches the driver.
    """
    scored = identify_language(held_out.select(F.col(text).alias("text"), F.col(lang).alias("lang")), filters, out="found")
    found = (scored.where(F.col("lang").isNotNull() & (F.col("found.grams") > 0)).groupBy("lang")
             .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(_at_best("found"), 0.5, 10_000).alias("median")))
    return {r["lang"]: 0.4 * r["median"] for r in found.where(F.col("n") >= JUDGED_DOCS).collect()}


def keep_known_languages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Drop documents in none of the languages that labels teach, and fill in missing labels.

    A document goes if it is null or has no letter, or if its best language knows fewer of its n-grams than that language's
    least score. Two kinds of document are given the benefit of the doubt: very short ones, and those labelled with a language
    that has too few labelled documents to set a least score. Without a least score of any language, only the first kind goes.
    Rows without an id are judged like others. All columns are kept.
    """
    held_out = is_held_out(doc_id, 4, 2)
    filters = fit_languages(docs.where(~held_out), text, lang)
    least = least_scores(docs.where(held_out), filters, text, lang)
    found = identify_language(docs.select(F.struct("*").alias("doc")).select("doc", F.col("doc")[text].alias("text")), filters, out="found")
    label = F.col("doc")[lang]
    needed = F.lit(min(least.values(), default=0.0))
    for language, low in least.items():
        needed = F.when(F.col("found.lang") == language, low).otherwise(needed)
    unjudged = F.coalesce(~label.isin(list(least)), F.lit(False))
    known = (_at_best("found") >= needed) | unjudged
    return (found.where((F.col("found.lang") != UNDETERMINED) & known)
            .select(F.col("doc").withField(lang, F.coalesce(label, "found.lang")).alias("doc")).select("doc.*"))
