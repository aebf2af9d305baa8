"""Web archive (WARC) files, and the records derived from archived responses.

Each archived page becomes two records that refer to it: its plain text
(``conversion``) and what was said about it (``metadata``: status, headers,
digests, title). Identifiers are made from the response's own, so building them
again gives the same ones.

Files are read and written by Spark's text source with the record separator as
line separator, so any store works. A page may itself contain that separator;
the declared lengths tell where a record really ends. No task holds more than a
few records at a time.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
import zlib
from collections import deque
from collections.abc import Iterable, Iterator
from html import unescape
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .html_text import BLOCKS, RAW
from .textwise import ROWS, add_columns

START, END = "WARC/1.0\r\n", "\r\n\r\n"
#: What stands between records of any version 1.
CUT = b"\r\n\r\nWARC/1."
#: Spark's rows hold less than this; a record that declares more can't be put together.
LONGEST = 2**31
#: Content that is passed on at once.
BATCH_BYTES = 2**24

_version = re.compile(rb"(?:WARC/1\.)?[0-9]+\r\n").match
_length = re.compile(rb"^content-length:[ \t]*([0-9]+)[ \t\r]*$", re.I | re.M).search


def header(name: str, headers: str = "headers") -> Column:
    """The value of a record's header, empty where it has none."""
    return F.regexp_extract(headers, rf"(?im)^{re.escape(name)}:[ \t]*(.*?)[ \t\r]*$", 1)


def _records(parts: Iterator[bytes]) -> Iterator[tuple[str, bytes, bool]]:
    """Headers, block and wholeness of the records of one file, from its text cut at every ``CUT``.

    A record that is shorter than it declares goes on behind the cut if it then
    ends at a later one, or with the file; otherwise the rest of it is missing.
    """
    waiting: deque[bytes] = deque()

    def more() -> bool:
        """Take in the next part; one that has no version number was cut out of the part before it."""
        nonlocal ahead
        if ahead is None:
            return False
        joined = [ahead]
        while (ahead := next(parts, None)) is not None and not _version(ahead):
            joined.append(ahead)
        waiting.append(CUT.join(joined))
        return True

    ahead = next(parts, None)
    while waiting or more():
        head, _, rest = waiting.popleft().partition(b"\r\n\r\n")
        head = head[_version(head).end() :] if _version(head) else head
        found = _length(head)
        declared = int(found[1]) if found else len(rest)
        whole = len(rest) >= declared
        if not whole and declared < LONGEST:
            size, taken = len(rest), 0
            while size < declared and (taken < len(waiting) or more()):
                size += len(CUT) + len(waiting[taken])
                taken += 1
            if size >= declared:
                joined = CUT.join([rest, *islice(waiting, taken)])
                if not joined[declared:].strip():
                    rest, whole = joined, True
                    for _ in range(taken):
                        waiting.popleft()
        if head:
            yield head.decode("utf-8", "replace"), rest[:declared], whole


def _read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records from rows of ``file`` and ``part``, which come in the order of the files."""
    rows = (row for batch in batches for row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
    names, kinds = ("headers", "block", "whole"), (pa.string(), pa.binary(), pa.bool_())
    found, size = [], 0

    def packed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*found), kinds)], names=names)

    for _, file in groupby(rows, itemgetter(0)):
        for record in _records(map(itemgetter(1), file)):
            found.append(record)
            size += len(record[1])
            if len(found) == ROWS or size > BATCH_BYTES:
                yield packed()
                found, size = [], 0
    if found:
        yield packed()


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of WARC files, plain or compressed: ``headers``, ``block`` and ``whole``.

    ``headers`` is the text of the record's own headers, ``block`` its content,
    which may quote other records. ``whole`` is false where the content is
    shorter than its declared length. Compressed files are read where they lie;
    the parts of others, which Spark splits, are first brought together by file.
    """
    lines = spark.read.option("lineSep", CUT.decode()).text(path)
    file = F.col("_metadata.file_path").alias("file")
    part = F.col("value").cast("binary").alias("part")
    if all(name.endswith(".gz") for name in lines.inputFiles()):
        parts = lines.select(file, part)
    else:
        place = [F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("row")]
        parts = lines.select(file, part, *place).repartition("file").sortWithinPartitions("file", "split", "row").select("file", "part")
    return parts.mapInArrow(_read_parts, "headers string, block binary, whole boolean")


def write_warc(records: DataFrame, path: str, *, compressed: bool = True, level: str = "BEST_SPEED") -> None:
    """Write records (``headers``, ``block``) as WARC files into a new folder."""
    line = F.concat(F.lit(START), "headers", F.lit(END), F.col("block").cast("string"))
    writer = records.select(line).write.option("lineSep", END).option("zlib.compress.level", level)
    writer.text(path, compression="gzip" if compressed else "none")


def record_headers(**fields: Column | str) -> Column:
    """Header lines from names (``_`` for ``-``) and values; NULL and empty values are left out."""
    lines = []
    for name, value in fields.items():
        value = value if isinstance(value, Column) else F.lit(value)
        lines.append(F.when(value != "", F.concat(F.lit(name.replace("_", "-") + ": "), value)))
    return F.concat_ws("\r\n", *lines)


def digest(data: bytes) -> str:
    """A labelled digest as archives write them."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def derived_id(source: str, kind: str) -> str:
    """The identifier of the record of this kind that is made from ``source``."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind}:{source}')}>"


_skipped = re.compile(rf"<!--.*?(?:-->|\Z)|<({RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>", re.I | re.S).sub
_breaks = re.compile(rf"</?(?:{'|'.join(sorted({*BLOCKS, 'br', 'hr'}))})\b[^>]*>", re.I).sub
_tags = re.compile(r"</?[a-z][^>]*>", re.I).sub
_title = re.compile(r"<title\b[^>]*>(.*?)</title", re.I | re.S).search
_charset = re.compile(rb"charset=[\"']?([A-Za-z0-9_-]+)", re.I).search


def plain_text(html: str) -> str:
    """All text of a page, one line per block."""
    text = unescape(_tags("", _breaks("\n", _skipped(" ", html))))
    return "\n".join(filter(None, (" ".join(line.split()) for line in text.split("\n"))))


def read_response(block: bytes) -> tuple[str, dict[str, list[str]], bytes]:
    """Status line, all values of each header (names in lower case) and decoded body of an HTTP response."""
    head, _, body = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    headers: dict[str, list[str]] = {}
    for name, _, value in (line.partition(":") for line in lines):
        headers.setdefault(name.strip().lower(), []).append(value.strip())
    if "chunked" in ",".join(headers.get("transfer-encoding", [])).lower():
        body = _unchunked(body)
    packed = ",".join(headers.get("content-encoding", [])).lower()
    try:
        body = gzip.decompress(body) if "gzip" in packed else zlib.decompress(body) if packed == "deflate" else body
    except (OSError, EOFError, zlib.error):
        pass  # crawlers often store the body unpacked under its old headers
    return status, headers, body


def _unchunked(body: bytes) -> bytes:
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:end].split(b";")[0], 16)
        except ValueError:
            return body if not parts else b"".join(parts)
        if not size:
            break
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size
    return b"".join(parts) if parts else body


def _decoded(body: bytes, kind: str) -> str:
    found = _charset(kind.encode()) or _charset(body[:2048])
    try:
        return body.decode(found[1].decode() if found else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def derive_response(block: bytes | None, source: str) -> tuple[str, str, str, str, str]:
    """Plain text, its digest, the metadata (JSON), and both new identifiers of one archived response.

    In the metadata, a header that the response repeats has a list of its values.
    """
    status, headers, body = read_response(block or b"")
    kind = headers.get("content-type", ["text/html"])[-1]
    html = _decoded(body, kind) if kind.lower().startswith(("text/", "application/xhtml")) else ""
    text = plain_text(html) if "html" in kind.lower() else html
    title = _title(html)
    text_id, about_id = derived_id(source, "conversion"), derived_id(source, "metadata")
    said = {
        "status": status,
        "headers": {name: values if len(values) > 1 else values[0] for name, values in headers.items()},
        "body-digest": digest(body),
        "body-length": len(body),
        "title": " ".join(unescape(title[1]).split()) if title else None,
        "text": text_id,
    }
    return text, digest(text.encode()), json.dumps(said, ensure_ascii=False), text_id, about_id


def derive_records(archive: DataFrame) -> DataFrame:
    """A conversion and a metadata record (``headers``, ``block``) for each response record.

    Both name the response (``WARC-Refers-To``), its address, date and payload
    digest. Records of other types, repeated ones included, give nothing of their
    own; repeated responses give repeated records. An empty or missing content
    gives an empty text. A response that is not whole is derived from as far as it
    goes, marked ``WARC-Truncated``.
    """
    responses = archive.where(F.lower(header("WARC-Type")) == "response").select(
        F.struct(
            header("WARC-Record-ID").alias("source"),
            header("WARC-Target-URI").alias("address"),
            header("WARC-Date").alias("date"),
            header("WARC-Payload-Digest").alias("payload"),
            F.when(~F.col("whole"), "length").otherwise("").alias("truncated"),
        ).alias("of"),
        F.struct("block", header("WARC-Record-ID").alias("source")).alias("response"),
    )
    new = "text string, digest string, said string, text_id string, about_id string"
    made = add_columns(responses, "response", new, lambda: _derived, drop=["response"])

    def record(kind: str, content: str, identifier: str, own: Column | str, media: str) -> Column:
        headers = record_headers(
            WARC_Type=kind,
            WARC_Record_ID=F.col(identifier),
            WARC_Refers_To=F.col("of.source"),
            WARC_Target_URI=F.col("of.address"),
            WARC_Date=F.col("of.date"),
            WARC_Refers_To_Payload_Digest=F.col("of.payload"),
            WARC_Truncated=F.col("of.truncated"),
            WARC_Block_Digest=own,
            Content_Type=media,
            Content_Length=F.octet_length(content).cast("string"),
        )
        return F.struct(headers.alias("headers"), F.col(content).cast("binary").alias("block"))

    return made.select(
        F.inline(
            F.array(
                record("conversion", "text", "text_id", F.col("digest"), "text/plain; charset=utf-8"),
                record("metadata", "said", "about_id", "", "application/json"),
            )
        )
    ).withColumn("whole", F.lit(True))


def _derived(responses: list[dict]) -> Iterable[tuple]:
    return zip(*(derive_response(each["block"], each["source"]) for each in responses))
