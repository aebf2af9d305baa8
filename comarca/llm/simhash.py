"""Near duplicates by SimHash fingerprints, found with fuzzy keys from a Golay code.

The binary Golay code cuts the 23-bit words into balls of radius 3 around its
codewords. A word near the middle of a ball gets that codeword's index as its
only key; a word at the rim also gets those of the five codewords at distance 4.
Any two words that differ in at most two bits then have a key in common.

A fingerprint is cut into three segments. Two fingerprints that differ in at
most two bits agree in one whole segment, and share a Golay key in the next;
the two together are the key they meet by, and a count of the differing bits
confirms the link. Keys that very many fingerprints share would make a pair of
each two of them; those fingerprints are linked through the fingerprints one bit
away instead, which finds the same links' components with a fixed number of rows
per fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from .components import connected_components, cut

#: Bits of fingerprints that the Golay keys can bridge.
MOST_BITS = 2
#: Fingerprints up to which a key's pairs are compared one by one.
PAIRED = 32
#: Generator polynomial of the [23, 12] Golay code.
GENERATOR = 0b101011100011
#: Hashes whose bits are counted at once.
COUNTED = 1 << 16


def fingerprint(text: str | None, words: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's word shingles, A to Z in lower case.

    A bit is set if it is set in over half the shingles' XXH64 hashes. A text
    with fewer words is one shingle; one without words has fingerprint zero.
    """
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    line = b" ".join(parts)
    if len(parts) <= words:
        return xxh64_intdigest(line, seed)
    lengths = np.fromiter(map(len, parts), np.int64, len(parts)) + 1
    ends = np.cumsum(lengths)
    starts = (ends - lengths)[: len(parts) - words + 1].tolist()
    stops = (ends[words - 1 :] - 1).tolist()
    set_bits, total = np.zeros(64, np.int64), len(starts)
    for at in range(0, total, COUNTED):
        pieces = zip(starts[at : at + COUNTED], stops[at : at + COUNTED])
        hashes = np.array([xxh64_intdigest(line[a:b], seed) for a, b in pieces], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > total, bitorder="little").view("<u8")[0])


def fingerprints(
    documents: DataFrame, *, key: str = "doc_id", text: str = "text", words: int = 3
) -> DataFrame:
    """``key`` and ``fingerprint`` (a long with the fingerprint's 64 bits) of every row."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint(value.as_py(), words) for value in batch.column(1)]
            bits = pa.array(np.array(marks, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), bits], names=["key", "fingerprint"])

    rows = documents.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(hashed, f"key {kind}, fingerprint bigint").withColumnRenamed("key", key)


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Syndromes of single bits; for each syndrome up to six error patterns, -1 beyond them."""
    syndrome = np.zeros(23, np.int64)
    for bit in range(23):
        rest = 1 << bit
        while rest.bit_length() > 11:
            rest ^= GENERATOR << (rest.bit_length() - 12)
        syndrome[bit] = rest
    patterns = np.full((2048, 6), -1, np.int64)
    found = np.zeros(2048, np.int64)
    for weight in range(5):
        for bits in combinations(range(23), weight):
            at = int(np.bitwise_xor.reduce(syndrome[list(bits)])) if bits else 0
            # a fourth error only counts where the nearest codeword is three bits away
            if weight < 4 or patterns[at, 0].item().bit_count() == 3:
                patterns[at, found[at]] = sum(1 << bit for bit in bits)
                found[at] += 1
    return syndrome, patterns


def golay_keys(words: np.ndarray) -> np.ndarray:
    """For each 23-bit word six 12-bit codeword indices; -1 where it has fewer."""
    syndrome, patterns = _tables()
    at = np.zeros(len(words), np.int64)
    for bit in range(23):
        at ^= np.where(words >> bit & 1, syndrome[bit], 0)
    errors = patterns[at]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> 11)


def meeting_keys(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(key, position) of all keys of 64-bit fingerprints: a segment and a Golay key of the next."""
    bits = marks.view(np.uint64)
    segments = [
        (bits >> np.uint64(shift) & np.uint64((1 << 23) - 1)).astype(np.int64) for shift in (0, 23, 46)
    ]
    keys, positions = [], []
    for number, segment in enumerate(segments):
        near = golay_keys(segments[(number + 1) % 3])
        row, column = np.nonzero(near >= 0)
        keys.append(number << 35 | segment[row] << 12 | near[row, column])
        positions.append(row)
    return np.concatenate(keys), np.concatenate(positions)


def _keyed(marks: DataFrame) -> DataFrame:
    """(meet, mark) with every key that each fingerprint in ``mark`` meets others by."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            keys, positions = meeting_keys(values)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(values[positions])], names=["meet", "mark"])

    return marks.mapInArrow(keyed, "meet bigint, mark bigint")


def link_fingerprints(marks: DataFrame) -> DataFrame:
    """Links that join the distinct fingerprints in column ``mark``, of which two make a link.

    Fingerprints at most ``MOST_BITS`` apart end up in one component, by a link
    of their own or by a chain of such links.
    """
    keyed = _keyed(marks)
    sizes = keyed.groupBy("meet").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    at = F.struct("meet").alias("at")
    met = keyed.select(at, "mark").join(sizes.select(at, "size"), "at")

    few = met.where(F.col("size") <= PAIRED).select("at", "mark")
    pairs = few.join(few.select("at", F.col("mark").alias("other")), "at").where(
        (F.col("mark") < F.col("other"))
        & (F.bit_count(F.col("mark").bitwiseXOR(F.col("other"))) <= MOST_BITS)
    )

    many = met.where(F.col("size") > PAIRED).select("mark").distinct()
    flips = F.array(*[F.lit(flip).cast("bigint") for flip in (0, -(1 << 63), *(1 << bit for bit in range(63)))])
    near = many.select("mark", F.explode(flips).alias("flip"))
    # at most 65 fingerprints lie within one bit of another, and any two of them within two
    through = near.groupBy(F.col("mark").bitwiseXOR(F.col("flip"))).agg(F.collect_list("mark").alias("marks"))
    joined = through.where(F.size("marks") > 1).select(
        F.explode("marks").alias("mark"), F.array_min("marks").alias("other")
    )
    return pairs.select("mark", "other").union(joined.where("mark != other").distinct())


def group_near_copies(
    documents: DataFrame, *, key: str = "doc_id", text: str = "text", words: int = 3
) -> DataFrame:
    """``key``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    ``component_id`` is the smallest key that can be reached by links between
    texts whose fingerprints differ in at most two bits, the row's own included.
    NULL and empty texts, and texts of white space, have fingerprint zero and
    are linked like any others; NULL keys are passed over in the minimum.
    Repeated rows stay repeated, and an empty table stays empty.
    """
    marked = cut(fingerprints(documents, key=key, text=text, words=words).toDF("key", "mark"))
    marks = cut(marked.groupBy("mark").agg(F.min("key").alias("first")))
    groups = connected_components(link_fingerprints(marks.select("mark"))).toDF("mark", "component")
    placed = marks.join(groups, "mark", "left").withColumn("component", F.coalesce("component", "mark"))
    firsts = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    named = placed.select("mark", F.struct("component").alias("at")).join(
        firsts.select(F.struct("component").alias("at"), "component_id"), "at"
    )
    at = F.struct("mark").alias("at")
    return (
        marked.select("key", "mark", at)
        .join(named.select(at, "component_id"), "at")
        .select(
            F.col("key").alias(key),
            F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"),
            "component_id",
        )
    )


def drop_near_copies(documents: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Whole rows of one document per group of near copies: the one with the smallest key.

    Rows that share a key are one document and stay or go together; rows with a
    NULL key stay.
    """
    grouped = group_near_copies(documents, key=key, text=text)
    kept = F.max(F.col(f"`{key}`") == F.col("component_id"))
    gone = grouped.groupBy(F.col(f"`{key}`")).agg(kept.alias("kept")).where("not kept")
    return documents.join(gone.select(key), key, "left_anti").select(*[f"`{c}`" for c in documents.columns])
