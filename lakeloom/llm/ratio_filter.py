"""Quality rules, and a likelihood-ratio test of each document against trusted text.

The words and word pairs of trusted documents and of the whole corpus are counted in hashed
buckets. A document's score is the mean log-ratio of the two probabilities over its words and
pairs, so its length does not matter. A fixed threshold decides; no chance is involved.
"""

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

BITS = 16

#: Words of a window that counts as repeated text.
WINDOW = 8

#: Characters that count as symbols.
SYMBOLS = "#*$%&|<>"

#: Words whose hash a process remembers.
REMEMBER = 400_000


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        h = xxhash.xxh64_intdigest(word)
        if len(self) < REMEMBER:
            self[word] = h
        return h


_hashes = _Hashes()


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word; words lie between blanks, tabs and line breaks."""
    words = text.encode("utf-8", "surrogatepass").split() if text else []
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def buckets(hashes: np.ndarray) -> np.ndarray:
    """Buckets of all words and of all pairs of neighbouring words."""
    pairs = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) ^ hashes[1:]
    return (np.concatenate([hashes, pairs * np.uint64(0xC2B2AE3D27D4EB4F)]) >> np.uint64(64 - BITS)).astype(np.int64)


def repeated_words(hashes: np.ndarray) -> int:
    """Number of words that lie in a window of ``WINDOW`` words found twice or more in the text."""
    n = len(hashes) - WINDOW + 1
    if n < 2:
        return 0
    windows = np.zeros(n, np.uint64)
    for k in range(WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + n]
    order = np.argsort(windows, kind="stable")
    same = np.flatnonzero(windows[order[1:]] == windows[order[:-1]])
    edges = np.zeros(len(hashes) + 1, np.int64)
    starts = np.unique(np.concatenate([order[same], order[same + 1]]))
    edges[starts] += 1
    edges[starts + WINDOW] -= 1
    return int((np.cumsum(edges) > 0).sum())


@dataclass(frozen=True)
class RatioModel:
    """Log-ratio of each bucket, as bytes of 32-bit floats, and the least score that passes."""

    ratios: bytes
    threshold: float


@functools.lru_cache(maxsize=4)
def _ratios(stored: bytes) -> np.ndarray:
    return np.frombuffer(stored, np.float32)


def fit_ratios(
    docs: DataFrame,
    trusted_ids: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    threshold: float = -0.3,
) -> RatioModel:
    """Count words and pairs of all ``docs``, and of those whose id is in ``trusted_ids``.

    ``trusted_ids`` has one column. Texts stay where they are: what meets the ids is two bytes for each word and pair.
    A task sends one row per bucket, whatever it has read.
    """

    @pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([buckets(word_hashes(t)).astype(np.uint16).tobytes() for t in texts], dtype=object)

    ids = trusted_ids.toDF("trusted_id").dropna().distinct()
    rows = docs.select(F.col(id_column).alias("id"), packed(F.col(text_column)).alias("buckets"))
    # Merging at every size keeps the plan, and so the memory it needs, the same.
    rows = rows.join(ids.hint("merge"), F.col("id") == F.col("trusted_id"), "left")
    rows = rows.select("buckets", F.col("trusted_id").isNotNull().alias("trusted"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 1 << BITS), np.int64)
        for batch in batches:
            for own, trusted in zip(batch.column(0), batch.column(1).to_pylist()):
                found = np.bincount(np.frombuffer(own.as_py(), np.uint16), minlength=1 << BITS)
                totals[0] += found
                if trusted:
                    totals[1] += found
        used = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, *totals[:, used])], ["bucket", "every", "trusted"])

    counts = rows.mapInArrow(count, "bucket long, every long, trusted long").groupBy("bucket")
    totals = np.zeros((2, 1 << BITS))
    for row in counts.agg(F.sum("every").alias("every"), F.sum("trusted").alias("trusted")).collect():
        totals[:, row.bucket] += row.every, row.trusted
    return ratio_model(*totals, threshold)


def ratio_model(every: np.ndarray, trusted: np.ndarray, threshold: float) -> RatioModel:
    """The model of bucket counts.

    Trusted counts are compared with those expected if trusted text were like the corpus. One
    added to both keeps buckets of rare words near zero, whatever the size of the corpus.
    """
    expected = every * (trusted.sum() / max(1, every.sum()))
    return RatioModel(np.log((trusted + 1) / (expected + 1)).astype(np.float32).tobytes(), threshold)


RULES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, score double, kept boolean"
)


def judge(text: str | None, model: RatioModel) -> tuple:
    """The fields of ``RULES`` for a whole text."""
    text = text or ""
    hashes = word_hashes(text)
    n = len(hashes)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    repeated = repeated_words(hashes)
    failed = n < 20 or 100 * repeated > 30 * n
    score = float(_ratios(model.ratios)[buckets(hashes)].mean()) if n else 0.0
    return (
        n,
        len(text) - sum(map(text.count, " \t\n\v\f\r")),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
        failed,
        score,
        not failed and score >= model.threshold,
    )


def rules_of(text: Column, model: RatioModel) -> Column:
    """Struct of counts, rule outcome, score and verdict for a text column.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines with
    a word that equal an earlier line) and ``n_repeat_words`` describe the whole text. Texts of
    under 20 words, or with over 30% of words in repeated windows, fail the rules whatever
    their score. A null text has no words.
    """

    @pandas_udf(RULES)
    def apply(texts: pd.Series) -> pd.DataFrame:
        names = [field.split()[0] for field in RULES.split(", ")]
        return pd.DataFrame([judge(t, model) for t in texts], columns=names)

    return apply(text)
