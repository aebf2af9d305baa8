"""Document quality without hand-made labels.

Several simple heuristics each call a text good or poor, or abstain. They
overlap and err, so expectation-maximisation estimates from their agreement how
reliable each of them is, and with that each text's probability of being good.
These probabilities then train a linear scorer on hashed features, which judges
every text, also where the heuristics abstain.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from operator import eq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .textwise import add_columns

#: Documents that the scorer is trained on.
SAMPLE = 2000
#: Size of the table of hashed features.
FEATURES = 2048
#: Least score of a good document: only those that are clearly poor are not.
GOOD = 0.25

GOOD_VOTE, POOR_VOTE, ABSTAIN = 2, 1, 0
_symbols = b"#$%&*|!{}<>=~^\\_@+"
_odd_end = re.compile(rb"[^\sA-Za-z0-9\x80-\xff.,;:?!'\")\]-][.,;:?!]*(?!\S)")
_ends = re.compile(rb"[.?!][\"')]*(?:\s|\Z)")


@dataclass(frozen=True)
class Facts:
    """What the heuristics look at."""

    size: int
    words: int
    symbols: float
    capitals: float
    echoes: float
    variety: float
    packed: float
    sentences: float
    word_length: float
    odd_ends: float


def facts(data: bytes) -> Facts:
    """Shares of symbols, capitals, repeated neighbours, different words, words that end in a symbol, and the like."""
    words = data.lower().split()
    count, size = len(words) or 1, len(data) or 1
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    letters = int(counts[65:91].sum() + counts[97:123].sum() + counts[128:].sum()) or 1
    return Facts(
        len(data),
        len(words),
        float(counts[list(_symbols)].sum()) / size,
        float(counts[65:91].sum()) / letters,
        sum(map(eq, words, words[1:])) / count,
        len(set(words)) / count**0.8,  # running text of any length stays near 2
        sum(len(zlib.compress(data[at : at + 32768], 1)) for at in range(0, len(data), 32768)) / size,
        len(_ends.findall(data)) / count,
        sum(map(len, words)) / count,
        len(_odd_end.findall(data)) / count,
    )


def _vote(value: float, poor_below: float, good_from: float, good_to: float, poor_above: float) -> int:
    if value < poor_below or value > poor_above:
        return POOR_VOTE
    return GOOD_VOTE if good_from <= value <= good_to else ABSTAIN


def votes(of: Facts) -> tuple[int, ...]:
    """Every heuristic's vote; those that need running text abstain on a few words."""
    few = of.words < 20
    return (
        _vote(of.symbols, 0, 0, 0.01, 0.04),
        _vote(of.capitals, 0, 0, 0.1, 0.3),
        ABSTAIN if few else _vote(of.echoes, 0, 0, 0.03, 0.15),
        ABSTAIN if few else _vote(of.variety, 0.5, 1, 9, 9),
        ABSTAIN if few else _vote(of.packed, 0.2, 0.3, 0.8, 1),
        ABSTAIN if few else _vote(of.sentences, 0.005, 0.02, 0.25, 0.5),
        ABSTAIN if few else _vote(of.word_length, 2.5, 4, 7.5, 12),
        _vote(of.odd_ends, 0, 0, 0.02, 0.1),
    )


VOTERS = 8


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns (patterns, voters) and how often each occurs.

    Returns each pattern's probability of being good and, as (class, voter),
    how often each voter calls poor and good texts good.
    """
    yes, no = (patterns == GOOD_VOTE).astype(float), (patterns == POOR_VOTE).astype(float)
    good = (yes.sum(axis=1) + 1) / (yes.sum(axis=1) + 4 * no.sum(axis=1) + 2)  # at first a complaint weighs more
    total = counts.sum()
    for _ in range(rounds):
        share = np.stack([1 - good, good]) * counts
        prior = (share.sum(axis=1) + 1) / (total + 2)
        # how often each voter that does vote says good; abstaining says nothing
        right = (share @ yes + 1) / (share @ (yes + no) + 2)
        chance = np.log(prior)[:, None] + np.log(right) @ yes.T + np.log(1 - right) @ no.T
        new = 1 / (1 + np.exp(np.clip(chance[0] - chance[1], -500, 500)))
        moved, good = np.abs(new - good).max(), new
        if moved < 1e-6:
            break
    return good, right


_shape = np.arange(256, dtype=np.uint32)
_shape[65:91], _shape[97:123], _shape[48:58], _shape[128:] = 65, 97, 48, 97


def features(data: bytes) -> np.ndarray:
    """Hashed features that add up to about one per group: letter shapes in threes, and word habits."""
    found = np.zeros(FEATURES, np.float32)
    shapes = _shape[np.frombuffer(data, np.uint8)]
    if len(shapes) > 2:
        threes = (shapes[:-2] << 16 | shapes[1:-1] << 8 | shapes[2:]) * np.uint32(2654435761) >> np.uint32(21)
        found += np.bincount(threes, minlength=FEATURES).astype(np.float32) / len(threes)
    of = facts(data)
    habits = {"echo": of.echoes, "variety": of.variety / 4, "packed": of.packed, "sentence": of.sentences}
    for name, value in habits.items():
        found[zlib.crc32(f"{name}:{min(int(value * 20), 20)}".encode()) % FEATURES] += 1
    return found


@dataclass(frozen=True)
class QualityModel:
    """Weights of the hashed features, and the bias."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """The probability that a text is good; 0 for texts without words."""
        data = (text or "").encode()
        if not data.strip():
            return 0.0
        return float(1 / (1 + np.exp(-np.clip(features(data) @ self.weights + self.bias, -500, 500))))


def train(rows: np.ndarray, good: np.ndarray, steps: int = 400, decay: float = 1e-4) -> QualityModel:
    """Logistic regression of probabilities on features by full-batch adaptive steps."""
    weights, bias = np.zeros(rows.shape[1], np.float32), 0.0
    pace, pace_bias = np.full_like(weights, 1e-8), 1e-8
    # both classes weigh the same
    weight = np.where(good > 0.5, 0.5 / max((good > 0.5).sum(), 1), 0.5 / max((good <= 0.5).sum(), 1)).astype(np.float32)
    for _ in range(steps):
        miss = (good - 1 / (1 + np.exp(-np.clip(rows @ weights + bias, -50, 50)))) * weight
        gradient, change = rows.T @ miss - decay * weights, miss.sum()
        pace += gradient**2
        pace_bias += change**2
        weights += 0.5 * gradient / np.sqrt(pace)
        bias += 0.5 * change / np.sqrt(pace_bias)
    return QualityModel(weights, float(bias))


def fit_quality(documents: DataFrame, *, key: str = "doc_id", text: str = "text", sample: int = SAMPLE) -> QualityModel:
    """Fit a model on a table of documents.

    The votes of all documents are counted by pattern, of which there are at
    most 3 to the power of ``VOTERS``. The scorer is trained on ``sample``
    keys, those whose hash is smallest, with one text each.
    """

    def voted(texts: list[str | None]) -> list[list[int]]:
        return [[sum(v * 3**at for at, v in enumerate(votes(facts((text or "").encode())))) for text in texts]]

    rows = documents.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    patterns = add_columns(rows, "text", "pattern int", lambda: voted, drop=["key", "text"]).groupBy("pattern").count().collect()
    if not patterns:
        return QualityModel(np.zeros(FEATURES, np.float32), 0.0)
    codes = np.array([row.pattern for row in patterns])
    good, _ = estimate(codes[:, None] // 3 ** np.arange(VOTERS) % 3, np.array([row["count"] for row in patterns], float))
    chance = dict(zip(codes.tolist(), good.tolist()))
    keys = [row.key for row in rows.select("key").distinct().orderBy(F.xxhash64("key"), "key").limit(sample).collect()]

    def described(texts: list[str | None]) -> tuple[list, list]:
        data = [(text or "").encode() for text in texts]
        return [features(each).tobytes() for each in data], voted(texts)[0]

    # a key may repeat on very many rows: one text stands for all of them
    chosen = rows.where(F.col("key").isin(keys)).groupBy("key").agg(F.min("text").alias("text"))
    found = add_columns(chosen, "text", "features binary, pattern int", lambda: described, drop=["text"]).collect()
    if not found:
        return QualityModel(np.zeros(FEATURES, np.float32), 0.0)
    found.sort(key=lambda row: (str(row.key), row.features))
    table = np.stack([np.frombuffer(row.features, np.float32) for row in found])
    return train(table, np.array([chance[row.pattern] for row in found], np.float32))


def score_quality(documents: DataFrame, model: QualityModel, *, text: str = "text", drop: Sequence[str] = ()) -> DataFrame:
    """Every row with ``quality`` (0 to 1) and ``good`` (whether that is at least ``GOOD``).

    Whole texts are read; NULL texts and texts without words have quality 0.
    Columns of the same names are replaced, all others but those in ``drop``
    stay, and repeated rows stay repeated. Nothing is shuffled.
    """

    def scored(texts: list[str | None]) -> tuple[list[float], list[bool]]:
        scores = [model.score(text) for text in texts]
        return scores, [score >= GOOD for score in scores]

    return add_columns(documents, text, "quality double, good boolean", lambda: scored, drop=drop)
