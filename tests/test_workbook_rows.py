"""Rows of a worksheet, in the usual form and in others that XML allows."""

from __future__ import annotations

import io
import zipfile

import pytest

from comarca.sources import workbooks

MAIN = workbooks.NS["m"]
# Made up for the test: every kind of cell, gaps, references, a comment that holds the end of a row, and self-closing rows.
USUAL = ('<row r="1" spans="1:3"><c r="A1" s="2" t="s"><v>1</v></c><c r="C1"><v>5.0</v></c></row>'
         '<row r="3"><c r="B3" t="inlineStr"><is><t>a &amp; &quot;b&quot; &amp;lt;</t></is></c><c r="AA3" t="str"><v> x </v></c><c r="AB3"/></row>')
OTHERS = ('<row r="4"/><row r="5"><c t="inlineStr" r="A5"><is><r><t>ri</t></r><r><t>ch&#13;</t></r></is></c></row>'
          '<row r="6"><c r="A6"><f>1+1</f><v>2</v></c></row>')
COMMENT = '<row r="7"><!-- </row> --><c r="A7"><v>7</v></c></row>'
USUAL_ROWS = [(0, ["second", None, "5"]), (1, []), (2, [None, 'a & "b" &lt;', *[None] * 24, " x ", None])]
OTHER_ROWS = [(3, []), (4, ["rich\r"]), (5, ["2"])]


def sheet(rows: str, prolog: str = '<?xml version="1.0" encoding="UTF-8"?>', end: str = "</sheetData></worksheet>") -> bytes:
    return f'{prolog}<worksheet xmlns="{MAIN}"><cols/><sheetData>{rows}{end}'.encode()


def read(content: bytes) -> list:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{workbooks.NS["r"]}"><sheets><sheet name="a" r:id="x"/></sheets></workbook>')
        archive.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{workbooks.NS["p"]}"><Relationship Id="x" Target="s.xml"/></Relationships>')
        archive.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}"><si><t>first</t></si><si><t>second</t></si></sst>')
        archive.writestr("xl/s.xml", content)
    return list(workbooks.workbook_rows("a.xlsx", buffer.getvalue()))


@pytest.mark.parametrize("chunk", [150, 1 << 18])
def test_all_forms_of_rows_are_read(monkeypatch, chunk):
    monkeypatch.setattr(workbooks, "CHUNK_BYTES", chunk)
    assert read(sheet(USUAL)) == USUAL_ROWS
    assert read(sheet(USUAL + OTHERS)) == USUAL_ROWS + OTHER_ROWS
    assert read(sheet(USUAL + OTHERS + COMMENT)) == USUAL_ROWS + OTHER_ROWS + [(6, ["7"])]
    assert read(sheet(USUAL + OTHERS, "<!-- made up -->")) == USUAL_ROWS + OTHER_ROWS


def test_a_broken_sheet_is_not_read():
    for content in (sheet(USUAL, end=""), sheet(USUAL + '<row r="9"><c r="A9"><v>&no;</v></c></row>'), sheet(USUAL).replace(b"x", b"\xff")):
        with pytest.raises(workbooks.ElementTree.ParseError):
            read(content)


def test_usual_rows_take_no_tree(monkeypatch):
    parsed = []
    whole = workbooks.ElementTree.iterparse
    monkeypatch.setattr(workbooks.ElementTree, "iterparse", lambda stream: parsed.append(len(stream.read())) or stream.seek(0) or whole(stream))
    content = sheet(USUAL * 100)
    read(content)
    assert sum(parsed) < len(content) / 10
