"""Removing passages that repeat what another document already says.

A passage repeats if a window of so many words also stands in a document with a
smaller key. Three steps find all of them:

1. Every window gets a mark, the smallest hash of a few consecutive words inside
   it. Neighbouring windows mostly share theirs, and equal windows always do. For
   each mark that several documents have, the first of them passes on the phrases
   around it.
2. The phrases travel to the documents that have their mark. Windows that have
   the mark but stand in none of its phrases are compared among themselves in the
   same way, each with its own hash as mark.
3. Each task compiles the phrases of the documents it holds into Aho-Corasick
   automata of bounded size and streams the documents through them. Only words
   that equal those of a phrase are removed.

The work grows with the text: a phrase reaches a document once for each of its
marks, however many other documents share it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words of a window, and of the shorter runs whose hashes mark it.
WINDOW, RUN = 13, 5
#: Bytes of texts whose windows are marked at once.
TOGETHER = 1 << 21
#: Documents that share automata, and phrases and different words that one automaton holds.
SHARED, HELD, WORDS = 256, 50_000, 1_000_000

_gaps = np.isin(np.arange(256), [32, *range(9, 14)])
_factors = (np.random.default_rng(12).integers(1 << 62, size=1024 + 128).astype(np.uint64) << np.uint64(1)) + np.uint64(1)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(29)


def _run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive words."""
    count = max(0, len(words) - size + 1)
    hashes = np.zeros(count, np.uint64)
    for at in range(size):
        hashes += words[at : at + count] * _factors[1024 + at % 128]
    return _mixed(hashes)


class Windows:
    """All windows of some texts: the text and place of each, its mark and its own hash."""

    def __init__(self, texts: list[bytes], window: int = WINDOW):
        data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        edges = np.diff(_gaps[data].astype(np.int8), prepend=1)
        self.starts, self.ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
        self.begins = np.cumsum([0, *(len(text) + 1 for text in texts)])
        text = np.searchsorted(self.begins, self.starts, "right") - 1
        sizes = self.ends - self.starts
        first = np.cumsum(sizes) - sizes
        place = np.arange(sizes.sum()) - np.repeat(first, sizes)
        letters = (data[~_gaps[data]].astype(np.uint64) + np.uint64(1)) * _factors[place & 1023]
        words = _mixed(np.add.reduceat(letters, first)) if len(first) else letters
        own = _run_hashes(words, window)
        runs = _run_hashes(words, min(RUN, window))
        marks = runs[: len(own)].copy()
        for at in range(1, len(runs) - len(own) + 1 if len(own) else 0):
            np.minimum(marks, runs[at : at + len(own)], out=marks)
        self.first = np.flatnonzero(text[: len(own)] == text[window - 1 :]) if len(own) else np.zeros(0, np.int64)
        self.text, self.last = text[self.first], self.first + window - 1
        self.marks, self.own = marks[self.first].view(np.int64), own[self.first].view(np.int64)


def _packed(documents: DataFrame) -> DataFrame:
    """The same with compressed texts, which are dealt out several times."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            texts = [pack(text or b"") for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary())], names=["key", "text"])

    # every later join asks for named keys; said here, all of them share one exchange of the texts
    return documents.mapInArrow(packed, documents.schema).where("key is not null")


def _unpacked(texts: pa.Array) -> list[bytes]:
    unpack = zstandard.ZstdDecompressor().decompress
    return [unpack(text) for text in texts.to_pylist()]


def _portions(batch: pa.RecordBatch, texts: list[bytes | None]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """The batch in parts whose texts have a bounded size, single long texts excepted."""
    start = size = 0
    for stop, text in enumerate(texts, 1):
        size += len(text or b"")
        if size >= TOGETHER or stop == len(texts):
            yield batch.slice(start, stop - start), [text or b"" for text in texts[start:stop]]
            start, size = stop, 0


def _distinct(keys: pa.Array, text: np.ndarray, marks: np.ndarray) -> pa.RecordBatch:
    """(mark, key), each mark once for each text."""
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (marks[1:] != marks[:-1])
    text, marks = text[new], marks[new]
    order = np.lexsort((marks, text))
    text, marks = text[order], marks[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (marks[1:] != marks[:-1])
    return pa.RecordBatch.from_arrays([pa.array(marks[new]), keys.take(pa.array(text[new]))], names=["mark", "key"])


def first_phrases(documents: DataFrame, marks: DataFrame, marked: Callable[[Windows], np.ndarray], window: int) -> DataFrame:
    """(key, home, phrase): for each document the phrases that the first document with the same mark has around it.

    ``documents`` has packed texts, ``marks`` the (mark, key) to look at, and
    ``marked`` says which of its hashes is a window's mark.
    """
    homes = marks.groupBy("mark").agg(F.min("key").alias("key"), F.count(F.lit(1)).alias("times")).where("times > 1")
    wanted = homes.groupBy("key").agg(F.collect_list("mark").alias("marks"))

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch, texts in _portions(whole, _unpacked(whole.column(1))):
                found = Windows(texts, window)
                asked = np.zeros(len(found.first), bool)
                own = marked(found)
                edges = np.searchsorted(found.text, np.arange(len(texts) + 1))
                for number, (start, stop) in enumerate(zip(edges, edges[1:])):
                    asked[start:stop] = np.isin(own[start:stop], batch.column(2)[number].values.to_numpy())
                # neighbouring windows with the same mark make one phrase
                joined = asked[1:] & asked[:-1] & (own[1:] == own[:-1]) & (np.diff(found.first) == 1) & (np.diff(found.text) == 0)
                first = np.flatnonzero(asked & ~np.append(False, joined)[: len(asked)])
                last = np.flatnonzero(asked & ~np.append(joined, False)[: len(asked)])
                text = found.text[first]
                begins = (found.starts[found.first[first]] - found.begins[text]).tolist()
                ends = (found.ends[found.last[last]] - found.begins[text]).tolist()
                phrases = [texts[t][a:b] for t, a, b in zip(text.tolist(), begins, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own[first]), batch.column(0).take(pa.array(text)), pa.array(phrases, pa.binary())],
                    names=["mark", "home", "phrase"],
                )

    kind = documents.schema["key"].dataType.simpleString()
    phrases = documents.join(wanted, "key").select("key", "text", "marks")
    phrases = phrases.mapInArrow(cut_out, f"mark bigint, home {kind}, phrase binary")
    # joined on a wrapped mark, so that both sides are dealt out anew and a very common mark can be split
    at = F.struct("mark").alias("at")
    asking = marks.select(at, "key").join(phrases.select(at, "home", "phrase"), "at")
    return asking.where("home < key").groupBy("key").agg(F.collect_list(F.struct("home", "phrase")).alias("phrases"))


def _all_marks(documents: DataFrame, window: int) -> DataFrame:
    """(mark, key) of all documents."""

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch, texts in _portions(whole, whole.column(1).to_pylist()):
                found = Windows(texts, window)
                yield _distinct(batch.column(0), found.text, found.marks)

    kind = documents.schema["key"].dataType.simpleString()
    return documents.mapInArrow(marked, f"mark bigint, key {kind}")


def _other_windows(documents: DataFrame, window: int) -> DataFrame:
    """(mark, key) of the windows that share a mark with their ``phrases`` but stand in none of them."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch, texts in _portions(whole, _unpacked(whole.column(1))):
                found = Windows(texts, window)
                phrases = Windows(batch.column(2).flatten().field("phrase").to_pylist(), window)
                rest = np.isin(found.marks, phrases.marks) & ~np.isin(found.own, phrases.own)
                yield _distinct(batch.column(0), found.text[rest], found.own[rest])

    kind = documents.schema["key"].dataType.simpleString()
    return documents.mapInArrow(compared, f"mark bigint, key {kind}")


def _code(number: int) -> str:
    """Three characters for a word. Few different ones keep the automata's nodes small."""
    return chr(number & 127) + chr(number >> 7 & 127) + chr(number >> 14)


def _extent(line: str, start: int, phrase: str, at: int, size: int) -> tuple[int, int]:
    """How far the words of a line and a phrase agree around a part of ``size`` characters that they share."""
    if start >= at and line.startswith(phrase, start - at):
        return start - at, start - at + len(phrase)
    first, last = start, start + size
    while first >= 3 and at >= 3 and line[first - 3 : first] == phrase[at - 3 : at]:
        first, at = first - 3, at - 3
    at += last - first
    while at < len(phrase) and line[last : last + 3] == phrase[at : at + 3]:
        last, at = last + 3, at + 3
    return first, last


def repeated_words(
    documents: list[tuple[object, list[bytes]]], phrases: Iterable[tuple[object, bytes]], window: int = WINDOW
) -> list[np.ndarray]:
    """Which words of each document (key and words) are in a window that a phrase of a smaller key has.

    The automata look for the words that all windows of a phrase have in common;
    around each place the document is compared with the phrase word by word.
    """
    covered = [np.zeros(len(words) + 1, np.int32) for _, words in documents]
    codes: dict[bytes, str] = {}
    cores: dict[str, dict[tuple[str, int], object]] = {}

    def search() -> None:
        automaton = ahocorasick.Automaton()
        for core, around in cores.items():
            automaton.add_word(core, (len(core), [(*place, home) for place, home in around.items()]))
        automaton.make_automaton()
        for (key, words), cover in zip(documents, covered):
            line = "".join([codes.get(word, "\x80\x80\x80") for word in words])
            found = []
            for end, (size, around) in automaton.iter(line):
                start = end + 1 - size
                if start % 3 == 0:
                    found += [_extent(line, start, phrase, at, size) for phrase, at, home in around if home < key]
            places = np.array([place for place in found if place[1] - place[0] >= 3 * window], np.int64).reshape(-1, 2) // 3
            np.add.at(cover, places[:, 0], 1)
            np.add.at(cover, places[:, 1], -1)
        codes.clear()
        cores.clear()

    most = max(1, window - RUN + 1)  # windows that surely have words in common
    for home, text in phrases:
        words = text.split()
        for word in words:
            if word not in codes:
                codes[word] = _code(len(codes))
        for first in range(0, len(words) - window + 1, most):
            part = words[first : first + most + window - 1]
            at = len(part) - window
            core = "".join([codes[word] for word in part[at:window]])
            place = "".join([codes[word] for word in part]), 3 * at
            around = cores.setdefault(core, {})
            around[place] = min(home, around.get(place, home))
        if len(cores) >= HELD or len(codes) >= WORDS:
            search()
    if cores:
        search()
    return [np.cumsum(cover[:-1]) > 0 for cover in covered]


def remove_repeated_passages(
    documents: DataFrame, *, key: str = "doc_id", text: str = "text", window: int = WINDOW
) -> DataFrame:
    """Every row's ``key``, ``n_words``, ``n_removed`` and ``kept``, the words that stay joined by one space.

    A word goes if one of the windows of ``window`` consecutive words around it
    also stands in a document with a smaller key; what counts are the texts as
    they are given. Words are parted by ASCII white space and compared exactly.
    NULL and empty texts have no words, and shorter texts than a window keep all.
    Rows that share a key are one document and don't repeat each other; those
    with a NULL key keep all words and are not searched. An empty table stays empty.
    """
    rows = documents.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("binary").alias("text"))
    named = _packed(rows.where("key is not null"))
    marks = _all_marks(rows.where("key is not null"), window)
    phrases = first_phrases(named, marks, lambda found: found.marks, window)
    others = _other_windows(named.join(phrases, "key").select("key", "text", "phrases"), window)
    more = first_phrases(named, others, lambda found: found.own, window).withColumnRenamed("phrases", "more")

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, SHARED):
                batch = whole.slice(start, SHARED)
                words = [text.split() for text in _unpacked(batch.column(1))]
                keys = batch.column(0).to_pylist()
                given = [column.is_valid().to_pylist() for column in batch.columns[2:]]
                places = [number for number, has in enumerate(zip(*given)) if any(has)]
                lists = [column.flatten() for column in batch.columns[2:]]
                found = chain(*(zip(values.field("home").to_pylist(), values.field("phrase").to_pylist()) for values in lists))
                gone = dict(zip(places, repeated_words([(keys[n], words[n]) for n in places], found, window)))
                counts = [int(gone[number].sum()) if number in gone else 0 for number in range(len(keys))]
                kept = [
                    b" ".join([word for word, out in zip(line, gone[number]) if not out] if count else line)
                    for number, (line, count) in enumerate(zip(words, counts))
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0),
                        pa.array(map(len, words), pa.int64()),
                        pa.array(counts, pa.int64()),
                        pa.array(kept, pa.binary()).cast(pa.string()),
                    ],
                    names=["key", "n_words", "n_removed", "kept"],
                )

    kind = rows.schema["key"].dataType.simpleString()
    joined = named.join(phrases, "key", "left").join(more, "key", "left").select("key", "text", "phrases", "more")
    found = joined.mapInArrow(removed, f"key {kind}, n_words bigint, n_removed bigint, kept string")
    words = F.filter(F.split(F.coalesce(F.col("text").cast("string"), F.lit("")), r"[ \t-\r]+"), lambda word: word != "")
    unnamed = rows.where("key is null").select(
        "key", F.size(words).cast("bigint").alias("n_words"), F.lit(0).cast("bigint").alias("n_removed"), F.array_join(words, " ").alias("kept"))
    return found.unionByName(unnamed).withColumnRenamed("key", key)
