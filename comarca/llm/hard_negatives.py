"""Hard negatives: vectors of another label that score nearly as high as an anchor's positives.

The vectors are stored along a Hilbert curve, so that neighbouring vectors share
a block, and every block has a zone map: the least and largest value of each
dimension. From these, interval arithmetic bounds the score that any vector of
the block can have with an anchor. An anchor only reads the blocks whose bounds
reach into one of the score windows it looks for.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ..session import shared_root
from .components import cut

#: Vectors of a block, blocks whose zone maps are looked through at once, and anchors that search together.
BLOCK, ZONES, TOGETHER = 512, 4096, 256
#: Windows whose best rows a task holds before it passes them on.
HELD = 50_000
#: Bits per dimension of a place on the Hilbert curve.
CURVE_BITS = 4
#: What components are multiplied by before they are rounded down.
SCALE = 256
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1

REQUEST = "key bigint, label bigint, point array<bigint>, windows array<struct<name:bigint,score:bigint,low:bigint,high:bigint>>"


def hilbert_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """The places of grid cells (rows of coordinates of so many bits) along a Hilbert curve, as rows of bytes.

    Works on all rows at once: from the highest bit down, the axes are turned to
    the curve's direction in the part of the grid that the cell lies in.
    """
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in range(len(axes)):
            turned = (axes[axis] >> level & 1).astype(bool)
            swapped = np.where(turned, 0, (axes[0] ^ axes[axis]) & below)
            axes[0] ^= np.where(turned, below, swapped)
            axes[axis] ^= swapped
    for axis in range(1, len(axes)):
        axes[axis] ^= axes[axis - 1]
    flips = np.zeros(axes.shape[1], np.int64)
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0)
    axes ^= flips
    order = [(axes >> level & 1).astype(np.uint8) for level in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(order).T, axis=1)


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    """A list column, of lists of equal length, as a matrix."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    if rows and len(values) % rows:
        raise ValueError("all vectors must have the same number of components")
    return values.reshape(rows, len(values) // max(rows, 1))


def whole_numbers(vectors: DataFrame, key: str, vector: str, label: str) -> DataFrame:
    """(key, label, point) of the rows that take part, one for each key, with components in whole numbers."""
    values = F.col("vector")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.select(
        F.col(f"`{key}`").cast("bigint").alias("key"),
        F.col(f"`{label}`").cast("bigint").alias("label"),
        F.col(f"`{vector}`").cast("array<double>").alias("vector"),
    ).where(F.col("key").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    point = F.transform("vector", lambda x: F.floor(x * SCALE))
    one = F.min(F.struct("label", point.alias("point"))).alias("one")
    return rows.groupBy("key").agg(one).select("key", "one.*")


def write_blocks(points: DataFrame, path: str) -> DataFrame:
    """The points as stored in blocks along the Hilbert curve, with the zone map of each block."""
    ends = points.agg(F.min(F.array_min("point")), F.max(F.array_max("point"))).first()
    low, high = ends[0] or 0, ends[1] or 0

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = (_matrix(batch.column(2), batch.num_rows) - float(low)) / (high - low + 1) * (1 << CURVE_BITS)
            places = hilbert_places(cells.astype(np.int64), CURVE_BITS) if cells.size else cells
            places = pa.array([place.tobytes() for place in places], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, places], names=["key", "label", "point", "place"])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                matrix = _matrix(part.column(2), part.num_rows)
                number += 1
                row = [number, part.column(0).to_numpy(), part.column(1).to_numpy(), matrix.ravel(), matrix.min(axis=0), matrix.max(axis=0)]
                yield pa.RecordBatch.from_arrays([pa.array([value]) for value in row], names=names)

    names = ["block", "keys", "labels", "points", "low", "high"]
    types = "block bigint, keys array<bigint>, labels array<bigint>, points array<bigint>, low array<bigint>, high array<bigint>"
    rows = points.mapInArrow(placed, "key bigint, label bigint, point array<bigint>, place binary")
    # the key splits places that very many equal vectors share
    rows = rows.repartitionByRange("place", "key").sortWithinPartitions("place", "key").select("key", "label", "point")
    rows.mapInArrow(packed, types).write.parquet(path)
    return points.sparkSession.read.parquet(path)


def score_bounds(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(least, largest) inner product of each point with anything between ``low`` and ``high``, both (blocks, dimensions)."""
    up, down = np.maximum(points, 0).astype(float), np.minimum(points, 0).astype(float)
    least, most = up @ low.T + down @ high.T, up @ high.T + down @ low.T
    slack = 1 + 1e-12 * (np.abs(least) + np.abs(most))  # for rounding of very large sums
    return least - slack, most + slack


def _scores(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of two matrices."""
    largest = [int(max(-int(m.min()), int(m.max()))) for m in (points, others)]
    bound = largest[0] * largest[1] * points.shape[1]
    if bound < 1 << 53:
        return (points.astype(float) @ others.T.astype(float)).astype(np.int64)
    return points @ others.T if bound <= HIGHEST else (points.astype(object) @ others.T.astype(object)).astype(np.int64)


def best_in_windows(
    keys: np.ndarray, labels: np.ndarray, scores: np.ndarray, request: dict, same: bool, count: int
) -> list[tuple[int, int, int, int, int]]:
    """(anchor, window's name and score, key, score) of the first rows in each of an anchor's windows."""
    allowed = (labels == request["label"]) & (keys != request["key"]) if same else labels != request["label"]
    at = np.nonzero(allowed)[0]
    at = at[np.lexsort((keys[at], -scores[at]))]
    falling, found = -scores[at], []
    for window in request["windows"]:
        first = np.searchsorted(falling, -min(window["high"], HIGHEST))
        for place in at[first : first + count]:
            if scores[place] < window["low"]:
                break
            found.append((request["key"], window["name"], window["score"], int(keys[place]), int(scores[place])))
    return found


def request_positives(blocks: DataFrame, count: int) -> DataFrame:
    """A request for each anchor, marked in column ``asking``, that leads to its best rows of the same label.

    The anchor's own block, where its neighbours on the curve are, shows how low
    the window must reach to hold so many of them.
    """

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in range(batch.num_rows):
                keys, labels, points, asking = (column[number].values.to_numpy(zero_copy_only=False) for column in batch.columns)
                points, rows = points.reshape(len(keys), -1), np.nonzero(asking)[0]
                products = _scores(points, points[rows]) if len(rows) else points
                whole = {"name": None, "score": None, "low": LOWEST, "high": HIGHEST}
                windows = []
                for column, row in enumerate(rows):
                    request = {"key": keys[row], "label": labels[row], "windows": [whole]}
                    near = best_in_windows(keys, labels, products[:, column], request, True, count)
                    windows.append([whole | {"low": near[-1][-1]} if len(near) == count else whole])
                columns = [keys[rows], labels[rows], list(points[rows]), windows]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, to_arrow_type(field.dataType)) for column, field in zip(columns, schema)], names=schema.names
                )

    schema = StructType.fromDDL(REQUEST)
    return blocks.select("keys", "labels", "points", "asking").mapInArrow(asked, schema)


def search_windows(blocks: DataFrame, requests: DataFrame, *, same: bool, count: int) -> DataFrame:
    """(anchor, name, of, key, score, rank): for each window of each request the first ``count`` rows in it.

    ``requests`` has the columns of ``REQUEST``. Rows of the anchor's own label
    are searched if ``same``, all others if not; the highest score comes first,
    then the smallest key.
    """
    sizes = blocks.agg(F.count(F.lit(1))).first()[0], requests.agg(F.count(F.lit(1))).first()[0]
    tiles, groups = (-(-size // most) or 1 for size, most in zip(sizes, (ZONES, TOGETHER)))
    asked = requests.groupBy(F.pmod(F.xxhash64("key"), F.lit(groups)).alias("group")).agg(
        F.collect_list(F.struct(*requests.columns)).alias("requests")
    )
    zones = blocks.groupBy(F.pmod(F.xxhash64("block"), F.lit(tiles)).alias("tile")).agg(
        F.collect_list(F.struct("block", "low", "high")).alias("zones")
    )
    asking = asked.withColumn("tile", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in range(batch.num_rows):
                group, requests, zones = (column[number] for column in batch.columns)
                requests, zones = requests.values, zones.values
                low, high = (_matrix(zones.field(name), len(zones)) for name in ("low", "high"))
                least, most = score_bounds(_matrix(requests.field("point"), len(requests)), low, high)
                wanted = np.zeros(least.shape, bool)
                for row, windows in enumerate(requests.field("windows").to_pylist()):
                    for window in windows:
                        wanted[row] |= (most[row] >= window["low"]) & (least[row] <= window["high"])
                needed = np.nonzero(wanted.any(axis=0))[0]
                keys = requests.field("key").to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([group.as_py()] * len(needed), pa.int64()),
                        zones.field("block").take(pa.array(needed)),
                        pa.array([keys[wanted[:, block]] for block in needed], pa.list_(pa.int64())),
                    ],
                    names=["group", "block", "wanted"],
                )

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[tuple, list[tuple]] = {}  # by window, over all blocks of the task

        def rows() -> pa.RecordBatch:
            columns = list(zip(*(row for found in best.values() for row in found))) or [[]] * 5
            best.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(column, pa.int64()) for column in columns], names=["anchor", "name", "of", "key", "score"]
            )

        for batch in batches:
            for number in range(batch.num_rows):
                keys, labels, points, requests, wanted = (column[number].values for column in batch.columns)
                keys, labels = keys.to_numpy(), labels.to_numpy()
                requests = requests.filter(pa.array(np.isin(requests.field("key").to_numpy(), wanted.to_numpy())))
                products = _scores(points.to_numpy().reshape(len(keys), -1), _matrix(requests.field("point"), len(requests)))
                for column, request in enumerate(requests.to_pylist()):
                    found = best_in_windows(keys, labels, products[:, column], request, same, count)
                    for window, new in groupby(found, lambda row: row[:2]):
                        joined = [*best.get(window, ()), *new]
                        best[window] = sorted(joined, key=lambda row: (-row[4], row[3]))[:count]
                if len(best) > HELD:
                    yield rows()
        yield rows()

    needed = asking.join(zones, "tile").select("group", "requests", "zones")
    needed = needed.mapInArrow(chosen, "group bigint, block bigint, wanted array<bigint>")
    reading = needed.join(blocks, "block").join(asked, "group").select("keys", "labels", "points", "requests", "wanted")
    found = reading.mapInArrow(scored, "anchor bigint, name bigint, of bigint, key bigint, score bigint")
    order = Window.partitionBy("anchor", "name").orderBy(F.desc("score"), "key")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: Callable[[Column], Column],
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
) -> DataFrame:
    """For each anchor and positive the best rows of other labels whose score is near the positive's.

    ``anchors`` tells from a key whether its row is an anchor. An anchor's positives are the
    ``positives`` other rows of its label with the highest inner product; its
    negatives for one of them are the first ``negatives`` rows of other labels
    whose score lies within ``percent`` of the positive's. Columns:
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score``, ``negative_score``.

    Components are multiplied by ``SCALE`` and rounded down, so scores are exact
    whole numbers. Equal scores are ordered by key. Rows with a NULL key, label
    or vector, or with a component that is NULL or not finite, take no part; of
    rows that share a key, the one with the smallest label and vector does.
    Anchors without positives and positives without negatives give no rows.
    """
    spark = vectors.sparkSession
    points = whole_numbers(vectors, key, vector, label)
    blocks = write_blocks(points, f"{shared_root(spark)}/vector-blocks-{uuid.uuid4().hex}")

    asked = cut(request_positives(blocks.withColumn("asking", F.transform("keys", anchors)), positives))
    best = search_windows(blocks, asked, same=True, count=positives)

    def part_of(share: int) -> Column:
        return F.col("score").cast("decimal(20,0)") * share / 100

    window = F.struct(
        F.col("key").alias("name"), "score", F.ceil(part_of(percent[0])).cast("bigint").alias("low"),
        F.floor(part_of(percent[1])).cast("bigint").alias("high"),
    )
    windows = best.groupBy(F.col("anchor").alias("key")).agg(F.collect_list(window).alias("windows"))
    asked = cut(asked.drop("windows").join(windows, "key"))
    return search_windows(blocks, asked, same=False, count=negatives).select(
        F.col("anchor").alias("anchor_id"),
        F.col("name").alias("positive_id"),
        "rank",
        F.col("key").alias("negative_id"),
        F.col("of").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
