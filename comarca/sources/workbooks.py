"""Spreadsheet workbooks (``.xlsx``) as a table of text cells.

A folder of workbooks is read with Spark's ``binaryFile`` source and decoded
on the executors by ``mapInArrow``: each task opens its files' zip archives,
streams the first worksheet's XML and emits one row per sheet row with the
file name, the 0-based row position and the cells as text.  Files are
decoded in parallel; only the rows of one file pass through one task, in
Arrow batches of bounded size.

Building a tree of a sheet takes most of the time.  So rows in the form that
spreadsheet programs write are taken apart by a pattern that only fits
well-formed ones, and the XML parser gets whatever doesn't fit it.

Numbers are rendered the way people read them: whole numbers without a
trailing ``.0``; empty cells are NULL.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from functools import cache
from itertools import accumulate, chain, islice
from typing import IO
from xml.etree import ElementTree
from xml.sax.saxutils import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cleaning import drop_blank_rows, rename_columns, select_positions

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_MAIN = "{%s}" % NS["m"]
CELLS_SCHEMA = "source_file string, row_index bigint, cells array<string>"
_COLUMN = re.compile(r"[A-Z]+")
BATCH_ROWS = 4096
CHUNK_BYTES = 1 << 18

# What stands before the rows of a sheet in UTF-8 whose elements have no prefix.
_OPENING = re.compile(rb'(?:<\?xml version="1\.0" encoding="(?:UTF|utf)-8"[^<>]*\?>)?\s*<worksheet(?= )[^<>]* xmlns="%s"[^!?]*?<sheetData>'
                      % re.escape(NS["m"].encode()))
_QUOTES = {"&quot;": '"', "&apos;": "'"}
_ROW = re.compile(r'<row r="([0-9]+)"(?: [A-Za-z0-9:]+="[^<>&"]*")*>')
# Column, type, value and text of a cell; last, a character that belongs to no such cell.
_TEXT = r"[^<>&\x00-\x08\x0B-\x1F\uFFFD-\uFFFF]*"
_TEXT += f"(?:&(?:amp|lt|gt|quot|apos);{_TEXT})*"
_CELL = re.compile(r'<c r="([A-Z]+)[0-9]+"(?: s="[0-9]+")?(?: t="([A-Za-z]+)")?(?:/>|>(?:<v>({0})</v>|<is><t(?: xml:space="preserve")?>({0})</t></is>)?</c>)|(.)'
                   .format(_TEXT), re.DOTALL)


@cache
def column_index(letters: str) -> int:
    """0-based position of a column such as ``AB``."""
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - ord("A") + 1)
    return index - 1


def render_number(text: str) -> str:
    """``5`` and ``5.0`` give ``5``; whole numbers stay as written, others keep their shortest form."""
    if text.removeprefix("-").isdigit():
        return text
    try:
        value = float(text)
    except ValueError:
        return text
    if value.is_integer() and abs(value) < 2 ** 63:
        return str(int(value))
    return repr(value)


def _first_sheet(archive: zipfile.ZipFile) -> str:
    workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    first = workbook.find("m:sheets/m:sheet", NS)
    rel_id = first.get("{%s}id" % NS["r"])
    rels = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("p:Relationship", NS):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    raise ValueError("workbook has no first sheet")


def _shared_strings(archive: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in archive.namelist():
        return []
    root = ElementTree.fromstring(archive.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(_MAIN + "t")) for si in root.findall("m:si", NS)]


def _value_text(kind: str | None, value: str | None, shared: list[str]) -> str | None:
    """The text of a cell that has its value in a ``v`` element."""
    if not value:
        return None
    if kind == "s":
        return shared[int(value)]
    if kind in ("str", "b", "e"):
        return value
    return render_number(value)


def _cell_text(cell, shared: list[str]) -> str | None:
    if cell.get("t") == "inlineStr":
        return "".join(t.text or "" for t in cell.iter(_MAIN + "t"))
    return _value_text(cell.get("t"), cell.findtext("m:v", None, NS), shared)


def _parsed_rows(stream: IO[bytes], shared: list[str]) -> Iterator[tuple[int, list]]:
    """The rows that a sheet has, by the XML parser."""
    for _, element in ElementTree.iterparse(stream):
        if element.tag == _MAIN + "row":
            cells: list = []
            for cell in element.findall("m:c", NS):
                column = column_index(_COLUMN.match(cell.get("r")).group(0))
                cells.extend([None] * (column - len(cells)))
                cells.append(_cell_text(cell, shared))
            yield int(element.get("r")) - 1, cells
            element.clear()


def _plain_row(text: str, shared: list[str]) -> tuple[int, list] | None:
    """A row without its end tag, or None if it isn't in the usual form."""
    start = _ROW.match(text)
    if not start:
        return None
    cells: list = []
    escaped = "&" in text
    for column, kind, value, inline, other in _CELL.findall(text, start.end()):
        if other:
            return None
        if escaped:
            value, inline = unescape(value, _QUOTES), unescape(inline, _QUOTES)
        missing = column_index(column) - len(cells)
        if missing > 0:
            cells.extend([None] * missing)
        cells.append(inline if kind == "inlineStr" else _value_text(kind, value, shared))
    return int(start.group(1)) - 1, cells


def _sheet_rows(stream: IO[bytes], shared: list[str]) -> Iterator[tuple[int, list]]:
    """The rows that a sheet has, each by the pattern if it fits and by the XML parser if not."""
    held = stream.read(CHUNK_BYTES)
    opening = _OPENING.match(held)
    if not opening:
        stream.seek(0)
        yield from _parsed_rows(stream, shared)
        return
    before, held, given = opening.group(0), held[opening.end():], 0
    while True:
        *rows, held = held.split(b"</row>")
        for row in rows:
            if b"<!" in row or b"<?" in row:  # these may hold what looks like the end of a row
                stream.seek(0)
                yield from islice(_parsed_rows(stream, shared), given, None)
                return
            plain = _plain_row(row.decode("utf-8", "replace"), shared)  # the pattern takes no replaced characters
            found = [plain] if plain else _parsed_rows(io.BytesIO(before + row + b"</row></sheetData></worksheet>"), shared)
            for each in found:
                yield each
                given += 1
        chunk = stream.read(CHUNK_BYTES)
        if not chunk:
            break
        held += chunk
    yield from _parsed_rows(io.BytesIO(before + held), shared)  # what follows the last end of a row


def workbook_rows(name: str, content: bytes):
    """Yield ``(row_index, cells)`` for every row of the workbook's first sheet, gaps as empty rows."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        shared = _shared_strings(archive)
        expected = 0
        with archive.open(_first_sheet(archive)) as stream:
            for index, cells in _sheet_rows(stream, shared):
                while expected < index:
                    yield expected, []
                    expected += 1
                yield index, cells
                expected = index + 1


def _readable(path: str, rows):
    """The rows, or an error that names the file they should come from."""
    try:
        yield from rows
    except (zipfile.BadZipFile, ElementTree.ParseError, KeyError, ValueError) as fault:
        raise ValueError(f"cannot read the workbook {path}: {fault}") from fault


def _batch(name: str, rows: list[tuple[int, list]]) -> pa.RecordBatch:
    indexes, cells = zip(*rows)
    ends = pa.array(accumulate(map(len, cells), initial=0), pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.array([name] * len(rows)), pa.array(indexes, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(chain.from_iterable(cells), pa.string()))],
        names=["source_file", "row_index", "cells"])


def _decode(batches):
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
            name = posixpath.basename(path)
            rows = _readable(path, workbook_rows(name, content))
            while some := list(islice(rows, BATCH_ROWS)):
                yield _batch(name, some)


def read_workbooks(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """All workbooks under ``path`` as ``source_file, row_index, cells`` (first sheet of each)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).select("path", "content")
    if files.select("path").isEmpty():
        raise FileNotFoundError(f"no workbook under {path}")
    return files.mapInArrow(_decode, CELLS_SCHEMA)


def as_columns(cells: DataFrame, count: int, prefix: str = "c") -> DataFrame:
    """The first ``count`` cells as columns ``c0 .. c{count-1}`` (NULL where a row is shorter)."""
    return cells.select("source_file", "row_index", *[
        F.try_element_at("cells", F.lit(i + 1)).alias(f"{prefix}{i}") for i in range(count)])


def with_header(cells: DataFrame, skip_rows: int) -> DataFrame:
    """Rows after ``skip_rows`` preamble rows and one header row (row positions kept)."""
    return cells.where(F.col("row_index") > F.lit(skip_rows))


def sheet_table(cells: DataFrame, skip_rows: int, positions: list[int], names: list[str]) -> DataFrame:
    """A sheet's data rows as a table: the cells at ``positions`` under ``names``, as text.

    ``skip_rows`` preamble rows and the header row after them are left out;
    blank rows are dropped.  Cast the columns to their types afterwards.
    """
    width = max(positions) + 1
    rows = as_columns(with_header(cells, skip_rows), width)
    picked = rename_columns(select_positions(rows, [2 + p for p in positions]), names)
    return drop_blank_rows(picked, names)
