"""Language identification by a linear-chain conditional random field over words.

Every word is scored for each language by hashed features: the word itself
(the lexicon), its first and last three letters (affixes) and its letter
trigrams. Learned transitions say how often the language changes from one word
to the next, and forward-backward gives each word's probabilities given all
words around it. A document's language is the one its words agree on most.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .textwise import add_columns

UNDETERMINED = "und"
#: Documents per language that a model is fitted on, those with the smallest hash of their key.
SAMPLE_PER_LANGUAGE = 250
#: Characters of all these documents together. Where they are longer, each is learned from up to an equal share.
SAMPLE_CHARACTERS = 20_000_000
#: Groups of a language's keys that are numbered side by side.
KEY_GROUPS = 8
#: Passes over the sample, and the size of its steps.
EPOCHS, STEP = 6, 0.5
#: Words in a row for forward-backward; longer texts continue in the next row, which takes over what is known.
ROW = 64
#: Size of the feature table.
FEATURES = 1 << 16
#: Characters of short texts that are scored together.
TOGETHER = 1 << 18


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(point).isalpha() for point in range(0x110000)), bool, 0x110000)


def _mix(values: np.ndarray, kind: int) -> np.ndarray:
    """Places in the feature table for hashes of one kind of feature."""
    values = (values + np.uint64(kind)) * np.uint64(0x9E3779B97F4A7C15)
    return (values >> np.uint64(48)).astype(np.int64) & (FEATURES - 1)


class Words:
    """The words (runs of letters) of some texts and where their features lie in the table."""

    def __init__(self, texts: list[str]):
        codes = np.frombuffer("\n".join(texts).lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        ends_of = np.cumsum([len(text.lower()) + 1 for text in texts])
        letter = _letters()[codes]
        edges = np.diff(letter.astype(np.int8), prepend=0, append=0)
        self.starts, self.ends = np.nonzero(edges == 1)[0], np.nonzero(edges == -1)[0]
        self.text = np.searchsorted(ends_of, self.starts, "right")
        lengths = self.ends - self.starts
        # letters of all words, words separated by a zero on each side
        padded = np.zeros(len(codes) + 6, np.uint64)
        padded[3:-3] = np.where(letter, codes, 0)
        at = np.nonzero(letter)[0] + 3
        middle = padded[at]
        self.trigrams = _mix(padded[at - 1] << np.uint64(42) | middle << np.uint64(21) | padded[at + 1], 1)
        self.first = np.cumsum(lengths) - lengths
        first, last = self.starts + 3, self.ends + 2
        long = lengths >= 3
        head = padded[first] << np.uint64(42) | padded[first + 1] << np.uint64(21) | np.where(long, padded[first + 2], 0)
        tail = padded[last] << np.uint64(42) | padded[last - 1] << np.uint64(21) | np.where(long, padded[last - 2], 0)
        if len(at):
            place = np.arange(len(at)) - np.repeat(self.first, lengths)
            powers = (2 * place.astype(np.uint64) + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F)
            whole = np.add.reduceat((middle + np.uint64(1)) * (powers ^ powers >> np.uint64(29)), self.first)
        else:
            whole = head
        self.single = np.stack([_mix(head, 2), _mix(tail, 3), _mix(whole, 4)], 1)
        self.lengths = lengths

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """(words, languages): the sum of each word's feature weights, its trigrams averaged."""
        if not len(self.starts):
            return np.zeros((0, weights.shape[1]), np.float32)
        near = np.add.reduceat(weights[self.trigrams], self.first, axis=0) / self.lengths[:, None]
        return near + weights[self.single].sum(axis=1)

    def rows(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Row and column of each word where every text begins a new row of ``ROW`` words."""
        counts = np.bincount(self.text) if len(self.text) else np.zeros(0, np.int64)
        within = np.arange(len(self.text)) - np.repeat(np.cumsum(counts) - counts, counts)
        needed = -(-counts // ROW)
        return (np.cumsum(needed) - needed)[self.text] + within // ROW, within % ROW, int(needed.sum())


def _messages(
    local: np.ndarray, there: np.ndarray, step: np.ndarray, goes_on: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """What the rows before and after say about the first and the last word of each row.

    ``goes_on`` marks the rows whose text continues in the next one. Each row is
    first summed up as one matrix from its first word's language to its last
    word's, so that a long text takes one short step for each row.
    """
    before, after = np.ones_like(local[:, 0]), np.ones_like(local[:, 0])
    joined = np.flatnonzero(goes_on | np.append(False, goes_on[:-1]))
    across = np.eye(len(step)) * local[joined, 0, None]
    for at in range(1, local.shape[1]):
        further = across @ step * local[joined, at, None]
        further /= further.sum(axis=(1, 2), keepdims=True)
        across = np.where(there[joined, at, None, None], further, across)
    whole = dict(zip(joined.tolist(), across))
    borders = np.flatnonzero(goes_on).tolist()
    for row in borders:
        value = before[row] @ whole[row] @ step
        before[row + 1] = value / value.sum()
    for row in reversed(borders):
        value = step @ (whole[row + 1] @ after[row + 1])
        after[row] = value / value.sum()
    return before, after


def marginals(
    scores: np.ndarray, there: np.ndarray, transitions: np.ndarray, goes_on: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over rows of words: each word's probabilities, and summed expected transitions.

    ``scores`` is (rows, words, languages); ``there`` marks the words that
    exist, which come first in their row; ``goes_on`` marks full rows that the
    next one continues. The transitions are those inside rows.
    """
    local = np.exp(scores - scores.max(axis=2, keepdims=True)).astype(np.float64)
    step = np.exp(transitions)
    size = scores.shape[1]
    ahead = np.empty_like(local)
    ahead[:, 0] = local[:, 0]
    back = np.ones_like(local)
    if goes_on is not None and goes_on.any():
        before, back[:, -1] = _messages(local, there, step, goes_on)
        ahead[:, 0] *= before
    ahead[:, 0] /= ahead[:, 0].sum(axis=1, keepdims=True)
    for at in range(1, size):
        value = (ahead[:, at - 1] @ step) * local[:, at]
        ahead[:, at] = value / value.sum(axis=1, keepdims=True)
    moved = np.zeros_like(step)
    for at in range(size - 1, 0, -1):
        arriving = local[:, at] * back[:, at]
        both = ahead[:, at - 1, :, None] * step * arriving[:, None]
        mass = both.sum(axis=(1, 2))
        moved += (both * (there[:, at] / mass)[:, None, None]).sum(axis=0)
        value = arriving @ step.T
        back[:, at - 1] = np.where(there[:, at, None], value / value.sum(axis=1, keepdims=True), 1)
    both = ahead * back
    return both / both.sum(axis=2, keepdims=True), moved


@dataclass(frozen=True)
class LanguageModel:
    """Feature weights (features, languages) and transition scores of a fitted field."""

    languages: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray

    def word_probabilities(self, texts: list[str]) -> tuple[Words, np.ndarray]:
        """The words of texts, and each word's probability of every language."""
        words = Words(texts)
        row, column, count = words.rows()
        scores = np.zeros((count, ROW, len(self.languages)), np.float32)
        there = np.zeros((count, ROW), bool)
        scores[row, column], there[row, column] = words.scores(self.weights), True
        if not count:
            return words, scores[:0, 0]
        text = words.text[column == 0]  # of each row
        goes_on = np.append(text[1:] == text[:-1], False)
        return words, marginals(scores, there, self.transitions, goes_on)[0][row, column]

    def identify(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """(language, score) of each text; the score is its words' mean probability."""
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        found: list[tuple[str, float]] = []
        start = size = 0
        for at, text in enumerate(texts, 1):
            size += len(text or "")
            if size >= TOGETHER or at == len(texts):
                part = [text or "" for text in texts[start:at]]
                words, chances = self.word_probabilities(part)
                sums = np.stack([np.bincount(words.text, c, len(part)) for c in chances.T], 1) if len(chances) else np.zeros((len(part), len(self.languages)))
                counts = np.bincount(words.text, minlength=len(part)) if len(chances) else np.zeros(len(part))
                best = sums.argmax(axis=1)
                found += [
                    (self.languages[b], min(1.0, float(s[b] / n))) if n else (UNDETERMINED, 0.0)
                    for b, s, n in zip(best, sums, counts)
                ]
                start, size = at, 0
        return found

    def label_runs(self, text: str) -> list[tuple[int, int, str]]:
        """(start, end, language) of the stretches of a text whose words share their likeliest language.

        Places are those of the lower-cased text, which for few characters is longer.
        """
        words, chances = self.word_probabilities([text])
        runs: list[tuple[int, int, str]] = []
        for start, end, best in zip(words.starts.tolist(), words.ends.tolist(), chances.argmax(axis=1)):
            language = self.languages[best]
            if runs and runs[-1][2] == language:
                runs[-1] = (runs[-1][0], end, language)
            else:
                runs.append((start, end, language))
        return runs


def fit(texts: list[str], labels: list[str], seed: int = 7) -> LanguageModel:
    """Fit a field on texts of one language each.

    Half rows from different texts are put side by side, so that the
    transitions learn changes of language as well as their rarity.
    """
    languages = tuple(sorted(set(labels)))
    if not languages:  # nothing learned: every text stays undetermined
        return LanguageModel((), np.zeros((FEATURES, 0), np.float32), np.zeros((0, 0)))
    words = Words(texts)
    known = np.array([languages.index(label) for label in labels])[words.text]
    size = len(languages)
    weights, transitions = np.zeros((FEATURES, size), np.float32), np.zeros((size, size))
    pace, pace_moves = np.full_like(weights, 1e-3), np.full_like(transitions, 1e-3)
    half = ROW // 2
    # halves of rows: consecutive words of one text
    counts = np.bincount(words.text, minlength=len(texts))
    begins = np.cumsum(counts) - counts
    halves = [at for begin, count in zip(begins, counts) for at in range(begin, begin + count - half + 1, half)]
    halves += [begin for begin, count in zip(begins, counts) if 0 < count < half]
    stops = np.repeat(begins + counts, counts)
    random = np.random.default_rng(seed)
    for _ in range(EPOCHS):
        order = random.permutation(np.array(halves, np.int64))
        order = np.concatenate([order, order[: len(order) % 2]])
        for start in range(0, len(order), 256):
            pairs = order[start : start + 256].reshape(-1, 2)
            at = pairs[:, :, None] + np.arange(half)
            inside = at < stops[pairs][:, :, None]
            row, _, _ = np.nonzero(inside)
            column = (np.cumsum(inside.reshape(len(pairs), -1), axis=1) - 1)[inside.reshape(len(pairs), -1)]
            picked = at[inside]
            features = np.concatenate([words.single[picked].ravel()])
            spans = words.lengths[picked]
            letters = np.repeat(words.first[picked] - np.cumsum(spans) + spans, spans) + np.arange(spans.sum())
            trigrams = words.trigrams[letters]
            firsts = np.cumsum(spans) - spans
            near = np.add.reduceat(weights[trigrams], firsts, axis=0) / spans[:, None]
            scores, there = np.zeros((len(pairs), ROW, size), np.float32), np.zeros((len(pairs), ROW), bool)
            scores[row, column] = near + weights[words.single[picked]].sum(axis=1)
            there[row, column] = True
            chances, moves = marginals(scores, there, transitions)
            truth = known[picked]
            miss = -chances[row, column]
            miss[np.arange(len(picked)), truth] += 1
            gradient = np.empty((FEATURES, size), np.float32)
            for language in range(size):
                each = miss[:, language]
                gradient[:, language] = np.bincount(features, np.repeat(each, 3), FEATURES) + np.bincount(
                    trigrams, np.repeat(each / spans, spans), FEATURES
                )
            same_row = row[1:] == row[:-1]
            seen = np.zeros_like(transitions)
            np.add.at(seen, (truth[:-1][same_row], truth[1:][same_row]), 1)
            gradient -= 1e-4 * weights
            change = seen - moves - 1e-2 * transitions
            pace += gradient**2
            pace_moves += change**2
            weights += STEP * gradient / np.sqrt(pace)
            transitions += STEP * change / np.sqrt(pace_moves)
    return LanguageModel(languages, weights, transitions)


def held_out(key: str) -> Column:
    """Whether a document is kept from learning: a quarter of all, by the CRC-32 of its key as text."""
    return F.coalesce(F.crc32(F.col(f"`{key}`").cast("string")) % 4 == 2, F.lit(False))


def fit_on_documents(
    documents: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    language: str = "lang",
    per_language: int = SAMPLE_PER_LANGUAGE,
    characters: int = SAMPLE_CHARACTERS,
) -> LanguageModel:
    """Fit a field on documents with a known language that are not held out.

    At most ``per_language`` keys of each language are used, those whose hash is
    smallest, and at most ``characters`` of their texts together, however many
    languages there are; this sample is all that reaches the driver.
    """
    known = documents.select(
        F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"), F.col(f"`{language}`").alias("language")
    ).where(~held_out(key) & F.col("language").isNotNull() & F.col("text").rlike(r"\p{L}"))
    first = known.select("key", "language", F.xxhash64("key").alias("hash")).distinct()
    for group in ([F.pmod("hash", F.lit(KEY_GROUPS))], []):  # the first of each group, then of the language
        order = Window.partitionBy("language", *group).orderBy("hash", "key")
        first = first.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language)
    keys = [row.key for row in first.select("key").distinct().collect()]
    # a key may repeat on very many rows: one text stands for all of them
    text = F.left(F.min("text"), F.lit(characters // max(1, len(keys))))
    rows = known.where(F.col("key").isin(keys)).groupBy("key", "language").agg(text.alias("text")).collect()
    rows.sort(key=lambda row: (zlib.crc32(str(row.key).encode()), row.language, row.text))
    return fit([row.text for row in rows], [row.language for row in rows])


def identify_languages(
    documents: DataFrame, model: LanguageModel, *, text: str = "text", drop: Sequence[str] = ()
) -> DataFrame:
    """Every row with ``lang_pred`` and ``score`` (0 to 1), told from its text alone.

    NULL texts and texts without a letter are ``und`` with score 0. Whole texts
    are read; of equally likely languages the first by name wins. Columns of the
    same names are replaced, all others but those in ``drop`` stay, and repeated
    rows stay repeated. Nothing is shuffled.
    """
    return add_columns(
        documents, text, "lang_pred string, score double", lambda: lambda texts: zip(*model.identify(texts)), drop=drop
    )


def keep_identified(documents: DataFrame, model: LanguageModel, *, text: str = "text") -> DataFrame:
    """The documents whose language can be told: those with at least one letter."""
    rows = documents.select(F.struct("*").alias("row"), F.col(f"`{text}`").alias("text"))
    return identify_languages(rows, model, drop=["text"]).where(F.col("lang_pred") != UNDETERMINED).select("row.*")
