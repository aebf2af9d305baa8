"""Census report cells to department populations.

The census report is a printed sheet per province: stacked blocks, each
opened by a marker row (``AREA # 02007`` and the department name), an inner
header row, one row per age, and a ``Total`` row carrying the printed total.
Rows between blocks (notes, a trailing summary) belong to no department.

Segmentation is positional, so it runs as windows in row order.  The
windows run over fixed-size slices of a sheet rather than whole sheets, and
a small per-slice table carries the open block across slice edges, so a
sheet of any length spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import AGE_BANDS, DEFAULTS, Settings
from ..functions.codes import code_suffix, is_whole_number, recode, starts_with, strip_text

ROW_KINDS = ("marker", "header", "detail", "total", "outside")


def label_census_rows(cells: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Label every non-blank census row with its block and its role in it.

    Returns ``source_file, row_index, c1, c2`` (stripped) and
    ``marker_row`` (row of the block's marker, NULL before a sheet's first
    marker), ``kind`` (one of :data:`ROW_KINDS`), the block's
    ``department_id`` and ``department`` (from the marker, before any recode),
    ``total_row`` and ``printed_total_text`` (NULL when the block has no Total).

    No task holds more than one slice of a sheet, however long the sheet:

    * each sheet is cut into slices of ``settings.census_slice_rows``
      consecutive row positions;
    * one summary row per slice (its last marker, whether it ends on a
      marker) goes through a window over slices, which carries the latest
      earlier marker into every slice; that table is the sheet divided by the
      slice size;
    * windows partitioned by (sheet, slice) find each row's marker and
      whether the row just before it is a marker;
    * block attributes (the marker's text, the first Total) are aggregated
      per block, partially before the shuffle, and joined back by block.
    """
    rows = (
        cells.where(F.col("row_index") >= settings.census_first_row)
        .dropna(how="all", subset=["c1", "c2", "c3", "c4"])
        .select("source_file", "row_index", strip_text("c1").alias("c1"), strip_text("c2").alias("c2"),
                F.floor(F.col("row_index") / F.lit(settings.census_slice_rows)).alias("slice"))
        .withColumn("is_marker", starts_with("c1", settings.block_start))
    )
    marker_here = F.when(F.col("is_marker"), F.col("row_index"))
    slices = rows.groupBy("source_file", "slice").agg(
        F.max(marker_here).alias("last_marker"),
        F.max_by(F.col("is_marker"), F.col("row_index")).alias("ends_on_marker"),
    )
    earlier = Window.partitionBy("source_file").orderBy("slice")
    carried = slices.select(
        "source_file", "slice",
        F.max("last_marker").over(earlier.rowsBetween(Window.unboundedPreceding, -1)).alias("marker_before"),
        F.lag("ends_on_marker").over(earlier).alias("marker_just_before"),
    )
    in_slice = Window.partitionBy("source_file", "slice").orderBy("row_index")
    rows = rows.join(carried, ["source_file", "slice"]).select(
        "source_file", "row_index", "c1", "c2", "is_marker",
        F.coalesce(F.max(marker_here).over(in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
                   F.col("marker_before")).alias("marker_row"),
        F.coalesce(F.lag("is_marker").over(in_slice), F.col("marker_just_before"), F.lit(False))
        .alias("after_marker"),
        "slice",
    ).repartition("source_file", "slice")  # one shuffle that the block aggregation and the rows both read
    # Inside a block: the marker, then exactly one skipped header row, then
    # details up to the first Total.  One aggregation per block finds the
    # marker's text and the first Total, and is joined back by block.
    total_here = ~F.col("is_marker") & ~F.col("after_marker") & starts_with("c1", settings.block_end)
    blocks = rows.where(F.col("marker_row").isNotNull()).groupBy("source_file", "marker_row").agg(
        F.max(F.when(F.col("is_marker"), F.col("c1"))).alias("marker_text"),
        F.max(F.when(F.col("is_marker"), F.col("c2"))).alias("department"),
        F.min(F.when(total_here, F.col("row_index"))).alias("total_row"),
        F.min_by(F.col("c2"), F.when(total_here, F.col("row_index"))).alias("printed_total_text"),
    )
    rows = rows.join(blocks, ["source_file", "marker_row"], "left")
    kind = (
        F.when(F.col("marker_row").isNull(), "outside")
        .when(F.col("is_marker"), "marker")
        .when(F.col("after_marker"), "header")
        .when(F.col("row_index") == F.col("total_row"), "total")
        .when(F.col("total_row").isNull() | (F.col("row_index") < F.col("total_row")), "detail")
        .otherwise("outside")
    )
    return rows.select(
        "source_file", "row_index", "c1", "c2", "marker_row", kind.alias("kind"),
        code_suffix("marker_text", 5).alias("department_id"), "department", "total_row", "printed_total_text",
    )


def _fail(message: str, *parts) -> F.Column:
    return F.raise_error(F.concat(F.lit(message), *parts))


def _whole(c, type_name: str) -> F.Column:
    """Parse a whole number; anything else, or an overflow, gives NULL."""
    return F.when(is_whole_number(c), F.col(c).try_cast(type_name))


def _parsed(labelled: DataFrame, strict: bool) -> DataFrame:
    """Add ``age``, ``people`` and ``printed_total`` to labelled block rows.

    With ``strict`` a detail row whose age or count is not a whole number, or a
    block without a Total, stops the job with an error naming sheet and row.
    """
    detail = F.col("kind") == "detail"
    where = (F.col("source_file"), F.lit(" row "), F.col("row_index").cast("string"))
    marker = (F.col("source_file"), F.lit(" row "), F.col("marker_row").cast("string"))
    age, people = _whole("c1", "long"), _whole("c2", "long")
    printed = _whole("printed_total_text", "long")
    in_block = F.col("marker_row").isNotNull()
    if strict:
        age = F.when(detail & age.isNull(), _fail("census age is not a whole number in ", *where)).otherwise(age)
        people = F.when(detail & people.isNull(), _fail("census count is not a whole number in ", *where)).otherwise(people)
        printed = (
            F.when(in_block & F.col("total_row").isNull(), _fail("census block has no Total row: ", *marker))
            .when(in_block & printed.isNull(), _fail("census total is not a whole number in block at ", *marker))
            .otherwise(printed)
        )
    return labelled.select("*", age.alias("age"), people.alias("people"), printed.alias("printed_total"))


def census_block_rows(cells: DataFrame, settings: Settings = DEFAULTS, strict: bool = True) -> DataFrame:
    """One row per detail row of a block, with the block's code, name and printed total."""
    rows = _parsed(label_census_rows(cells, settings), strict).where(F.col("kind") == "detail")
    return rows.select(
        "source_file", "row_index", "department_id", "department", "age", "people", "printed_total",
    )


def census_block_summary(cells: DataFrame, settings: Settings = DEFAULTS, strict: bool = True,
                         bands=AGE_BANDS) -> DataFrame:
    """One row per block: marker position, code, name, band sums, sum of all ages and printed total.

    ``bands`` lists (column, lowest age, highest age).

    One aggregation per block with partial aggregation, so a long block is
    summed map-side before its rows meet.  Codes are as printed.
    """
    rows = _parsed(label_census_rows(cells, settings), strict).where(F.col("marker_row").isNotNull())
    detail = F.col("kind") == "detail"
    return rows.groupBy("source_file", "marker_row").agg(
        F.max("department_id").alias("department_id"),
        F.max("department").alias("department"),
        *[
            F.sum(F.when(detail & F.col("age").between(lo, hi), F.col("people")).otherwise(F.lit(0)))
            .cast("long").alias(name)
            for name, lo, hi in bands
        ],
        F.sum(F.when(detail, F.col("people")).otherwise(F.lit(0))).cast("long").alias("summed_total"),
        F.max("printed_total").alias("printed_total"),
        # Layout checks that do not depend on the parsed columns, so they hold
        # even when a reader needs none of the populations.
        F.min(F.when(detail & (_whole("c1", "long").isNull() | _whole("c2", "long").isNull()),
                     F.col("row_index"))).alias("first_bad_row"),
        F.max("total_row").alias("total_row"),
        F.max(_whole("printed_total_text", "long").isNotNull()).alias("total_is_number"),
    )


def census_populations(cells: DataFrame, settings: Settings = DEFAULTS, bands=AGE_BANDS) -> DataFrame:
    """One row per census block: age-band populations and the printed total, codes repaired.

    The total is the printed one, not a sum of ages.  Blocks without detail
    rows still give a row, with zero bands.
    """
    blocks = census_block_summary(cells, settings, bands=bands)
    # Every reader needs the code, so a malformed block stops any job that
    # reads departments, not only those that read the populations.
    marker = (F.col("source_file"), F.lit(" row "), F.col("marker_row").cast("string"))
    code = (
        F.when(F.col("first_bad_row").isNotNull(),
               _fail("census count is not a whole number in ", F.col("source_file"), F.lit(" row "),
                     F.col("first_bad_row").cast("string")))
        .when(F.col("total_row").isNull(), _fail("census block has no Total row: ", *marker))
        .when(~F.col("total_is_number"), _fail("census total is not a whole number in block at ", *marker))
        .otherwise(F.col("department_id"))
    )
    return blocks.select(
        recode(code, settings.census_recode).alias("department_id"), "department",
        *[name for name, _, _ in bands], F.col("printed_total").alias("pop_total"),
    )


def sheet_fingerprints(cells: DataFrame) -> DataFrame:
    """One row per sheet with a fingerprint that changes when any of its cells does."""
    row = F.xxhash64(*[c for c in cells.columns if c != "source_file"]).cast("decimal(38,0)")
    return cells.groupBy("source_file").agg(
        F.concat_ws(":", F.count(F.lit(1)), F.sum(row)).alias("fingerprint"))


def census_block_errors(cells: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Rows that break the block layout: ``bad_number`` details and Totals, and ``no_total`` markers."""
    labelled = label_census_rows(cells, settings)
    problem = (
        F.when((F.col("kind") == "detail") & (_whole("c1", "long").isNull() | _whole("c2", "long").isNull()), "bad_number")
        .when((F.col("kind") == "total") & _whole("c2", "long").isNull(), "bad_number")
        .when((F.col("kind") == "marker") & F.col("total_row").isNull(), "no_total")
    )
    return (
        labelled.select("source_file", "row_index", problem.alias("problem"))
        .where(F.col("problem").isNotNull())
    )


def census_total_mismatch(cells: DataFrame, settings: Settings = DEFAULTS, strict: bool = True) -> DataFrame:
    """Blocks whose printed total differs from the sum of all their detail rows."""
    blocks = census_block_summary(cells, settings, strict)
    return blocks.where(~F.col("printed_total").eqNullSafe(F.col("summed_total"))).select(
        "source_file", F.col("marker_row").alias("row_index"), "department_id", "printed_total",
        "summed_total", (F.col("printed_total") - F.col("summed_total")).alias("difference"),
    )
