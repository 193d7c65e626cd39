"""Helpers the corpus operators share: stored intermediates, bounded samples and hashed words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from airtime.session import stored

#: Lower-cases A-Z, keeps digits and every byte of non-ASCII letters, and turns all else into spaces.
LETTERS_AND_DIGITS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                           for b in range(256))


def sample_per_label(df: DataFrame, label: str, rows: int) -> DataFrame:
    """About ``rows`` rows of each value of ``label``, or all where there are fewer.

    One count per label reaches Spark's driver; labels are classes such as languages, so they are few.
    """
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect() if r[0] is not None}
    return df.sampleBy(label, {k: min(1.0, rows / n) for k, n in counts.items()}, seed=17)


def utf8(texts: pa.Array) -> Iterator[bytes]:
    """The texts as UTF-8, a few at a time in memory; null reads as empty."""
    for start in range(0, len(texts), 128):
        for value in texts.slice(start, 128).cast(pa.binary()).to_pylist():
            yield value or b""


def hashed(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` consecutive hashed words; none if there are fewer words."""
    count = len(words) - size + 1
    if size < 1 or count < 1:
        return np.empty(0, np.uint64)
    out = np.full(count, size, np.uint64)
    for k in range(size):
        out ^= words[k:k + count]
        out *= np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def finite_vectors(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The vectors of finite numbers as matrices of doubles, one for each length, with the vectors' places in ``vectors``.

    Null and empty vectors and those with a null or non-finite entry are left out.
    """
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths[lengths > 0]):
        places = np.flatnonzero(lengths == length)
        entries = vectors.take(pa.array(places)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
        matrix = entries.reshape(-1, length)
        finite = np.isfinite(matrix).all(axis=1)
        if finite.any():
            yield places[finite], matrix[finite]


def is_held_out(doc_id: str, parts: int, part: int) -> Column:
    """Whether a row belongs to fold ``part`` of ``parts``, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == part, F.lit(False))
