"""Columns computed from a text column where the rows lie, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

#: Rows whose texts are worked on at once.
ROWS = 256

Compute = Callable[[list[str | None]], Sequence[Sequence]]


def add_columns(
    rows: DataFrame, text: str, new: str, prepare: Callable[[], Compute], *, drop: Sequence[str] = ()
) -> DataFrame:
    """The rows with the columns that ``new`` declares, in place of any that have these names in any case.

    ``prepare`` is called once per task and returns a function from a list of
    texts to the new columns' values. Columns in ``drop`` are not returned.
    """
    added = StructType.fromDDL(new)
    replaced = {name.lower() for name in added.names}
    kept = [field for field in rows.schema if field.name.lower() not in replaced and field.name not in drop]
    source = rows.select(*[f"`{field.name}`" for field in kept], f"`{text}`")
    types = [to_arrow_type(field.dataType) for field in added]
    names = [*(field.name for field in kept), *added.names]

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS):
                batch = whole.slice(start, ROWS)
                values = compute(batch.column(len(kept)).to_pylist())
                arrays = [pa.array(value, kind) for value, kind in zip(values, types)]
                yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *arrays], names=names)

    return source.mapInArrow(mapped, StructType([*kept, *added]))
