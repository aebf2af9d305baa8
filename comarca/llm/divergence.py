"""How the word use of a language's sources differs, from each other and from the language.

A term's share in a source is its count there over all counts, smoothed and in
billionths, so that all arithmetic is exact. Two results come from the shares:
for every pair of sources the summed difference over all terms, and for every
source the terms that it uses most beyond the language's average.

The latter are found by a dominance skyband. Within a source, a term ranks before
another if it has no smaller count there, no larger count in the language, and
comes earlier in UTF-8. A term with k such terms before it can't be among the best
k, whatever the sums turn out to be, so every partition drops these terms; what
is left is merged, thinned once more in the same way, and ranked exactly.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .components import cut

#: Documents of a language that a term must be in to count.
FEWEST_DOCUMENTS = 30
#: Terms that are ranked for each source.
BEST_TERMS = 50
#: Added to every count, and what all shares of a source add up to.
SMOOTHING, WHOLE = 5, 1_000_000_000
#: Different terms of a task's sources that are held before they are passed on.
HELD = 400_000
#: Sources whose differences are summed at once.
TILE = 128
#: Parts that a language's terms are dealt out in.
SLICES = 64

#: Bytes that are part of a term stay, A to Z in lower case; all others part terms.
_TERM_BYTES = bytes(
    byte if byte > 127 else ord(chr(byte).lower()) if chr(byte) in string.ascii_letters else 32 for byte in range(256)
)


def count_terms(documents: DataFrame) -> DataFrame:
    """(language, source, term, count, documents) from columns ``language``, ``source`` and ``text``.

    A task passes on partial counts, so a term can have several rows.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict = defaultdict(Counter)
        found: dict = defaultdict(Counter)

        def rows() -> Iterator[pa.RecordBatch]:
            for (language, source), terms in counts.items():
                size = len(terms)
                if size:
                    held = found[language, source]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([language] * size, pa.string()),
                            pa.array([source] * size, pa.string()),
                            pa.array(list(terms), pa.binary()).cast(pa.string()),
                            pa.array(list(terms.values()), pa.int64()),
                            pa.array([held[term] for term in terms], pa.int64()),
                        ],
                        names=["language", "source", "term", "count", "documents"],
                    )
            counts.clear()
            found.clear()

        for batch in batches:
            for number, (language, source, text) in enumerate(zip(*(column.to_pylist() for column in batch.columns)), 1):
                terms = text.translate(_TERM_BYTES).split()
                counts[language, source].update(terms)
                found[language, source].update(set(terms))
                if number % 256 == 0 and sum(map(len, counts.values())) > HELD:
                    yield from rows()
        yield from rows()

    rows = documents.select("language", "source", F.col("text").cast("binary"))
    return rows.mapInArrow(counted, "language string, source string, term string, count bigint, documents bigint")


def common_terms(documents: DataFrame, fewest: int = FEWEST_DOCUMENTS) -> DataFrame:
    """(language, term, total, seen) of the terms in at least so many documents of a language.

    ``total`` is a term's count in the language and ``seen`` its count in each source.
    """
    counted = count_terms(documents).repartition("language", "term")
    counted = counted.groupBy("language", "source", "term").agg(
        F.sum("count").alias("count"), F.sum("documents").alias("documents")
    )
    terms = counted.groupBy("language", "term").agg(
        F.sum("documents").alias("documents"),
        F.sum("count").alias("total"),
        F.collect_list(F.struct("source", "count")).alias("seen"),
    )
    return terms.where(F.col("documents") >= fewest).drop("documents")


def share(count: Column, total: Column, terms: Column) -> Column:
    """A smoothed share in billionths, from 1."""
    scaled = (count + SMOOTHING).cast("decimal(20,0)") * WHOLE
    return F.call_function("div", scaled, (total + SMOOTHING * terms).cast("decimal(20,0)")) + 1


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The same for arrays, with totals already smoothed; in three steps that fit into 64 bits."""
    rest, found = counts + SMOOTHING, 0
    for _ in range(3):
        found, rest = found * 1000 + rest * 1000 // totals, rest * 1000 % totals
    return found + 1


def _tile_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Summed differences of the sources of two tiles; the rows of a pair of tiles follow each other."""
    at = sums = None

    def finished() -> Iterator[pa.RecordBatch]:
        if at:
            language, tile, other = at
            first, second = np.nonzero(np.ones_like(sums) if tile != other else ~np.eye(len(sums), dtype=bool))
            values = sums[first, second]
            names, others = np.array(left, object)[first], np.array(right, object)[second]
            for pair in [(names, others)] + [(others, names)] * (tile != other):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(values), pa.string()), *(pa.array(n, pa.string()) for n in pair), pa.array(values)],
                    names=["language", "source", "item", "value"],
                )

    for batch in batches:
        columns = dict(zip(batch.schema.names, batch.columns))
        keys = zip(*(columns[name].to_pylist() for name in ("language", "tile", "other")))
        start = 0
        for key, run in groupby(keys):
            stop = start + sum(1 for _ in run)
            if key != at:
                yield from finished()
                at = key
                members = [columns[side][start].as_py() for side in ("members", "others")]
                left, right = ([member["source"] for member in side] for side in members)
                totals = np.array([member["total"] for side in members for member in side], np.int64)
                totals += SMOOTHING * columns["terms"][start].as_py()
                places = [{name: place for place, name in enumerate(names)} for names in (left, right)]
                sums = np.zeros((len(left), len(right)), np.int64)
            for first in range(start, stop, 1024):
                seen = columns["seen"].slice(first, min(1024, stop - first))
                sizes = seen.value_lengths().to_numpy()
                row, values = np.repeat(np.arange(len(sizes)), sizes), seen.flatten()
                names, values = values.field("source").to_pylist(), values.field("count").to_numpy()
                counts = np.zeros((len(sizes), len(totals)), np.int64)
                for shift, place in zip((0, len(left)), places):
                    column = np.array([place.get(name, -1) for name in names], np.int64)
                    here = column >= 0
                    counts[row[here], shift + column[here]] = values[here]
                part = shares(counts[sizes > 0], totals) if len(names) else counts[:0]
                for number in range(len(left)):
                    sums[number] += np.abs(part[:, len(left) :] - part[:, number, None]).sum(axis=0)
            start = stop
    yield from finished()


def source_distances(terms: DataFrame, sources: DataFrame) -> DataFrame:
    """(language, source, item, value): each source's summed difference from each other one of its language."""
    order = Window.partitionBy("language").orderBy("source")
    tiles = (
        sources.withColumn("tile", F.floor((F.row_number().over(order) - 1) / TILE))
        .groupBy("language", "terms", "tile")
        .agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("members"))
    )
    others = tiles.select("language", F.col("tile").alias("other"), F.col("members").alias("others"))
    pairs = tiles.join(others, "language").where("tile <= other")
    pairs = pairs.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))))
    rows = terms.select("language", F.pmod(F.xxhash64("term"), F.lit(SLICES)).cast("int").alias("slice"), "seen")
    # an empty row for each language: sources without any terms are at distance 0
    empty = F.array().cast(rows.schema["seen"].dataType)
    rows = rows.union(tiles.select("language", F.lit(0), empty).distinct())
    parts = rows.join(pairs, ["language", "slice"]).sortWithinPartitions("language", "tile", "other")
    parts = parts.mapInArrow(_tile_distances, "language string, source string, item string, value bigint")
    return parts.groupBy("language", "source", "item").agg(F.sum("value").alias("value"))


def skyband(rows: DataFrame, best: int) -> DataFrame:
    """What every partition keeps of its terms: those dominated by fewer than ``best`` others of their source.

    Columns: language, source, term, count, total and any others.
    """
    names = rows.columns

    def thinned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, counts, totals = None, np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            every = [batch.column(names.index(name)).to_numpy() for name in ("count", "total")]
            keys = zip(*(batch.column(names.index(name)).to_pylist() for name in ("language", "source")))
            start, kept = 0, np.zeros(batch.num_rows, bool)
            for key, run in groupby(keys):
                stop = start + sum(1 for _ in run)
                if key != at:
                    at, counts, totals = key, counts[:0], totals[:0]
                for first in range(start, stop, 256):
                    here = slice(first, min(first + 256, stop))
                    count, total = every[0][here], every[1][here]
                    # terms come in UTF-8 order, so only earlier ones can dominate
                    before = ((counts >= count[:, None]) & (totals <= total[:, None])).sum(axis=1)
                    inside = (count >= count[:, None]) & (total <= total[:, None])
                    stays = before + np.tril(inside, -1).sum(axis=1) < best
                    kept[here] = stays
                    counts, totals = np.append(counts, count[stays]), np.append(totals, total[stays])
                start = stop
            yield batch.filter(pa.array(kept))

    return rows.sortWithinPartitions("language", "source", "term").mapInArrow(thinned, rows.schema)


def leading_terms(terms: DataFrame, sources: DataFrame, best: int = BEST_TERMS) -> DataFrame:
    """(language, source, item, value, rank): the terms whose share in a source is most above the language's."""
    rows = terms.select("language", "term", "total", F.inline("seen"))
    known = sources.select("language", "source", "terms", F.col("total").alias("of_source"), "of_language")
    above = share(F.col("count"), F.col("of_source"), F.col("terms")) - share(
        F.col("total"), F.col("of_language"), F.col("terms")
    )
    rows = rows.join(known, ["language", "source"]).withColumn("value", above).where("value > 0")
    rows = rows.select("language", "source", "term", "count", "total", "value")
    merged = skyband(skyband(rows, best).repartition("language", "source"), best)
    return ranked(merged.select("language", "source", F.col("term").alias("item"), "value")).where(F.col("rank") <= best)


def ranked(rows: DataFrame) -> DataFrame:
    """The rows of each source with their rank, largest value first and then by name."""
    order = Window.partitionBy("language", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def audit_sources(
    documents: DataFrame,
    *,
    text: str = "text",
    language: str = "lang",
    source: str = "source",
    fewest: int = FEWEST_DOCUMENTS,
    best: int = BEST_TERMS,
) -> DataFrame:
    """How each source of a language differs: ``language``, ``source``, ``part``, ``item``, ``value``, ``rank``.

    Part ``pair`` has every other source of the language with the summed
    difference of all terms' shares, part ``term`` the leading terms with their
    lead. Terms are runs of letters, A to Z in lower case, and of all characters
    beyond ASCII. NULLs count as empty strings, equal values are ranked by name,
    and repeated rows count repeatedly. A source without terms has the smoothed
    shares of empty counts; an empty table gives no rows.
    """
    rows = documents.select(
        *(F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(name) for c, name in ((language, "language"), (source, "source"), (text, "text")))
    )
    terms = cut(common_terms(rows, fewest))
    languages = terms.groupBy("language").agg(F.count(F.lit(1)).alias("terms"), F.sum("total").alias("of_language"))
    counts = terms.select("language", F.inline("seen")).groupBy("language", "source").agg(F.sum("count").alias("total"))
    sources = (
        rows.select("language", "source").distinct()
        .join(counts, ["language", "source"], "left")
        .join(languages, "language", "left")
        .fillna(0, ["total", "terms", "of_language"])
    )
    sources = cut(sources)
    pairs = ranked(source_distances(terms, sources)).withColumn("part", F.lit("pair"))
    leading = leading_terms(terms, sources, best).withColumn("part", F.lit("term"))
    return pairs.unionByName(leading).select("language", "source", "part", "item", "value", "rank")
