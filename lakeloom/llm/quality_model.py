"""Quality classifier trained without labels, from heuristics that overlap and may disagree.

Each heuristic measures one thing and votes good, poor or not at all on that alone, so a text of
symbols may still look good to the one that counts repeated words. Expectation-maximisation
estimates from all votes how often each heuristic is right on good and on poor documents, and how
many documents are good; that gives every pattern of votes a probability of quality. These
probabilities train a linear scorer over hashed word shapes, which judges all documents.
"""

import functools
import zlib
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

GOOD, POOR, SILENT = "1", "0", "-"

SYMBOLS = "#*$%&|<>{}[]\\^~="

#: Marks that sentences need; there should be few of them to a word.
MARKS = ".,;:!?"

#: What a heuristic measures, the highest value that it calls good and the lowest that it calls poor.
HEURISTICS = (
    ("symbols per word", 0.01, 0.10),
    ("words that repeat the last one", 0.02, 0.05),
    ("words in capitals", 0.03, 0.15),
    ("words seen before", 0.35, 0.55),
    ("symbols and marks per word", 0.35, 0.80),
    ("distance of the share of bare words from that of prose", 0.12, 0.20),
    ("word pairs seen before", 0.10, 0.25),
)

#: Share of words in prose that no mark touches, and the fewest words on which it is judged.
BARE_WORDS, ENOUGH_WORDS = 0.82, 40

#: Buckets of hashed word shapes; the last two features are repeated and seen words.
SHAPES = 1 << 9

#: Least probability of quality of a document that is kept.
KEPT_FROM = 0.5

#: Longest piece of a word that has one shape; text without blanks is a row of such pieces.
PIECE = 40

#: Pieces whose shape a process remembers.
REMEMBER = 300_000


def _measures(text: str, words: list[str]) -> list[float]:
    # Ten words more in the divisor keep one odd word from condemning a short text.
    n = len(words) + 10
    symbols = sum(map(text.count, SYMBOLS))
    bare = abs(sum(map(str.isalpha, words)) / len(words) - BARE_WORDS) if len(words) > ENOUGH_WORDS else 0.15
    return [
        symbols / n,
        sum(map(eq, words, words[1:])) / n,
        sum(map(str.isupper, words)) / n,
        (len(words) - len(set(words))) / n,
        (symbols + sum(map(text.count, MARKS))) / n,
        bare,
        (len(words) - 1 - len(set(zip(words, words[1:])))) / n,
    ]


def votes(text: str | None) -> str:
    """One letter per heuristic. A text without a word is poor to all of them."""
    words = text.split() if text else []
    if not words:
        return POOR * len(HEURISTICS)
    return "".join([GOOD if x <= good else POOR if x >= poor else SILENT for x, (_, good, poor) in zip(_measures(text, words), HEURISTICS)])


@dataclass(frozen=True)
class Labellers:
    """What the votes say about those who cast them.

    ``right_on_good`` and ``right_on_poor`` hold each labeller's share of right votes on good and on
    poor documents, ``good_share`` is the share of good documents, and ``quality`` maps each pattern
    of votes to its probability of quality.
    """

    right_on_good: list[float]
    right_on_poor: list[float]
    good_share: float
    quality: dict[str, float]


def judge_labellers(counts: dict[str, int], rounds: int = 500) -> Labellers:
    """Estimate labellers by expectation-maximisation from the number of documents per pattern of votes.

    Votes are taken as independent within a class, and silence says nothing. All labellers start as right
    on 0.8 of either class, with half of the documents good; ten made-up votes hold back those that rarely vote.
    Labellers must overlap: where no two of them vote on a document, nothing tells the classes apart.
    """
    if not counts:
        return Labellers([], [], 0.5, {})
    patterns = sorted(counts)
    n = np.array([counts[p] for p in patterns], float)
    up, down = (np.array([[v == vote for v in p] for p in patterns], float) for vote in (GOOD, POOR))
    rates = np.full(2 * up.shape[1] + 1, 0.8)
    rates[-1] = 0.5
    for _ in range(rounds):
        on_good, on_poor = rates[:-1].reshape(2, -1)
        odds = up @ np.log(on_good / (1 - on_poor)) - down @ np.log(on_poor / (1 - on_good)) + np.log(rates[-1] / (1 - rates[-1]))
        quality = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        good, poor = n * quality, n * (1 - quality)
        before, rates = rates, np.concatenate([
            (good @ up + 8) / (good @ (up + down) + 10), (poor @ down + 8) / (poor @ (up + down) + 10), [(good.sum() + 1) / (n.sum() + 2)],
        ])
        if np.abs(rates - before).max() < 1e-6:
            break
    on_good, on_poor = rates[:-1].reshape(2, -1).tolist()
    return Labellers(on_good, on_poor, float(rates[-1]), dict(zip(patterns, quality.tolist())))


class _Shapes(dict):
    """Bucket of each piece's shape: runs of letters, capitals and digits, other characters as they are."""

    def __missing__(self, piece: str) -> int:
        shape = last = ""
        for c in piece:
            k = "A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c
            if k != last:
                shape += k
            last = k
        bucket = zlib.crc32(shape.encode("utf-8", "replace")) % SHAPES
        if len(self) < REMEMBER:
            self[piece] = bucket
        return bucket


_shapes = _Shapes()


def _pieces(words: list[str]) -> list[str]:
    """The words, with those longer than ``PIECE`` cut into successive pieces."""
    if max(map(len, words)) <= PIECE:
        return words
    return [word[i : i + PIECE] for word in words for i in range(0, len(word), PIECE)]


def features(text: str | None) -> np.ndarray:
    """Shares of hashed word shapes, of repeated words and of words seen before."""
    out = np.zeros(SHAPES + 2, np.float32)
    words = text.split() if text else []
    if words:
        pieces = _pieces(words)
        buckets = np.fromiter(map(_shapes.__getitem__, pieces), np.int64, len(pieces))
        out[:SHAPES] = np.bincount(buckets, minlength=SHAPES) / len(pieces)
        out[SHAPES:] = 10 * sum(map(eq, words, words[1:])) / (len(words) + 10), (len(words) - len(set(words))) / (len(words) + 10)
    return out


@dataclass(frozen=True)
class QualityModel:
    """Weights of the linear scorer, as bytes of 32-bit floats; the last one is the constant."""

    weights: bytes

    def score(self, text: str | None) -> float:
        """Probability of quality of a whole text; 0 for one that is null or has no word."""
        if not text or text.isspace():
            return 0.0
        w = _weights(self.weights)
        return float(1 / (1 + np.exp(-np.clip(features(text) @ w[:-1] + w[-1], -50, 50))))


@functools.lru_cache(maxsize=4)
def _weights(stored: bytes) -> np.ndarray:
    return np.frombuffer(stored, np.float32)


def train_scorer(x: np.ndarray, good: np.ndarray, steps: int = 600, rate: float = 0.3) -> QualityModel:
    """Logistic regression of the probabilities ``good`` on feature rows ``x``."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)]).astype(np.float64)
    w, size = np.zeros(x.shape[1]), np.full(x.shape[1], 1e-8)
    for _ in range(steps if len(x) else 0):
        step = x.T @ (1 / (1 + np.exp(-np.clip(x @ w, -50, 50))) - good) / len(x) + 1e-6 * w
        size += step**2
        w -= rate * step / np.sqrt(size)
    return QualityModel(w.astype(np.float32).tobytes())


def fit_quality(docs: DataFrame, text_column: str = "text", sample: int = 6000) -> QualityModel:
    """Learn a quality model from unlabelled ``docs``.

    The votes of all rows enter the estimate, as counts per pattern (at most three to the power of the
    number of heuristics). At most about ``sample`` different texts, picked by a hash, train the scorer:
    repeated rows and copies train it once. Other columns are ignored. Without rows, every text scores 0.5.
    """

    @pandas_udf("string")
    def cast(texts: pd.Series) -> pd.Series:
        return pd.Series([votes(t) for t in texts], dtype=object)

    @pandas_udf("binary")
    def shares(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t).tobytes() for t in texts], dtype=object)

    text = F.col(text_column)
    counts = {r[0]: r[1] for r in docs.select(cast(text).alias("votes")).groupBy("votes").count().collect()}
    quality = judge_labellers(counts).quality
    part = min(1.0, sample / max(1, sum(counts.values())))
    picked = docs.select(text).where(F.pmod(F.xxhash64(text), F.lit(1 << 30)) < int(part * (1 << 30))).distinct()
    rows = picked.select(cast(text).alias("votes"), shares(text).alias("x")).collect()
    x = np.array([np.frombuffer(r.x, np.float32) for r in rows]).reshape(-1, SHAPES + 2)
    return train_scorer(x, np.array([quality[r.votes] for r in rows]))


def quality_of(text: Column, model: QualityModel) -> Column:
    """Probability of quality (0 to 1) for a text column."""

    @pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype=float)

    return score(text)
