"""Exact duplicates: texts that are equal apart from the case of A to Z.

Texts meet by a 128-bit content hash. Inside a hash group they are compared
byte for byte, so different texts that happen to share a hash stay apart.
Copies are combined before they are shuffled: a text that fills a third of the
table arrives as one row per task.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .sharding import expand_copies


def folded(text: Column) -> Column:
    """The text with A to Z in lower case; NULL counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def content_hash(text: Column) -> Column:
    """A 128-bit hash of a text's bytes."""
    return F.unhex(F.md5(text))


def find_copies(
    documents: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    hashed: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """One row per document with the copy that stays of its text.

    Columns: ``key``, ``keep_id`` (the largest key with this text),
    ``group_size`` (rows with this text), ``kept`` and ``text_sha256``. Rows
    that repeat key and text are counted as copies and only one of them is
    kept. NULL texts are empty texts; a NULL key loses against any other.
    """
    rows = documents.select(F.col(f"`{key}`").alias("_key"), folded(F.col(f"`{text}`")).alias("_text"))
    rows = rows.withColumns({"_hash": hashed(F.col("_text")), "_sha": F.unhex(F.sha2("_text", 256))})
    texts = rows.groupBy("_hash", "_sha", "_text").agg(
        F.max("_key").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    # _sha names each text found by comparing bytes; were it to name two, no row could be told apart
    named = texts.groupBy("_hash", "_sha").agg(
        F.when(F.count(F.lit(1)) == 1, F.max("keep_id"))
        .otherwise(F.raise_error(F.lit("two different texts share both digests")).cast(documents.schema[key].dataType))
        .alias("keep_id"),
        F.sum("group_size").alias("group_size"),
    )
    # joined on a value of both digests: each side is dealt out by it, and a frequent one can be split
    name = F.concat("_hash", "_sha").alias("_name")
    keys = rows.groupBy("_key", "_hash", "_sha").agg(F.count(F.lit(1)).alias("_copies"))
    joined = keys.select("_key", "_copies", "_sha", name).join(named.select(name, "keep_id", "group_size"), "_name")
    return expand_copies(joined, "_copies", "_copy").select(
        F.col("_key").alias(key),
        "keep_id",
        "group_size",
        (F.col("_key").eqNullSafe(F.col("keep_id")) & (F.col("_copy") == 0)).alias("kept"),
        F.lower(F.hex("_sha")).alias("text_sha256"),
    )


def drop_copies(documents: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Whole rows, one for each different text: the one with the largest key.

    Same rules as :func:`find_copies`; among rows that repeat the key, one whose
    other columns sort last stays; columns with maps have no order and don't
    count. Each task first drops the copies it holds.
    """
    ordered = [f"row.`{f.name}`" for f in documents.schema if "map<" not in f.dataType.simpleString()]
    whole = F.col("row") if len(ordered) == len(documents.columns) else F.struct(*ordered)
    rows = documents.select(F.struct("*").alias("row"))
    same = folded(F.col(f"row.`{text}`"))
    order = Window.partitionBy(content_hash(same), same).orderBy(F.col(f"row.`{key}`").desc(), whole.desc())
    return rows.withColumn("place", F.row_number().over(order)).where("place = 1").select("row.*")
