"""Workbook source on small workbooks written by the test."""

import io
import os
import tempfile
import zipfile

from pyspark.sql import functions as F

from airtime.plans import jobs

_NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" ' \
      'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _cell(ref, text, shared):
    if text is None:
        return ""
    if ref.startswith("A"):
        return f'<c r="{ref}" t="inlineStr"><is><t>{text}</t></is></c>'
    shared.append(text)
    return f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>'


def _write_workbook(path, sheets):
    """sheets: {name: [[cell text or None, ...], ...]}; made-up content for the test."""
    shared = []
    sheet_xml = {}
    for n, (name, rows) in enumerate(sheets.items(), start=1):
        body = "".join(
            f'<row r="{r}">' + "".join(_cell(f"{chr(65 + i)}{r}", v, shared) for i, v in enumerate(row)) + "</row>"
            for r, row in enumerate(rows, start=1))
        sheet_xml[n] = f'<worksheet {_NS}><sheetData>{body}</sheetData></worksheet>'
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {_NS}><sheets>' + "".join(
            f'<sheet name="{name}" sheetId="{n}" r:id="rId{n}"/>' for n, name in enumerate(sheets, start=1))
            + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">' + "".join(
                       f'<Relationship Id="rId{n}" Target="worksheets/sheet{n}.xml"/>' for n in sheet_xml)
                   + "</Relationships>")
        for n, xml in sheet_xml.items():
            z.writestr(f"xl/worksheets/sheet{n}.xml", xml)
        z.writestr("xl/sharedStrings.xml", f'<sst {_NS}>' + "".join(f"<si><t>{s}</t></si>" for s in shared)
                   + "</sst>")


def _typed_workbook(rows, sheet="Sheet1"):
    """A made-up workbook of typed cells: each cell is (type, value), a number without a type, or None."""
    body = "".join("<row>" + "".join(
        "<c/>" if v is None else f'<c t="{v[0]}"><v>{v[1]}</v></c>' if isinstance(v, tuple) else f"<c><v>{v}</v></c>" for v in row)
        + "</row>" for row in rows)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {_NS}><sheets><sheet name="{sheet}" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {_NS}><sheetData>{body}</sheetData></worksheet>")
    return out.getvalue()


def test_copied_sheet_rows_come_back_once_each(spark):
    # Made-up cells: two equal rows, one with a line break, one with quotes.
    cells = "id string, territory string, channel string, date string, time_minute string, average_audience string, tv_rating string, share string"
    data = [("w", "Sheet1", n, *[v] * 8) for n, v in enumerate(["x", "x", "a\nb", 'q"\\', None], start=2)] + [("w", "Notes", 1, *["n"] * 8)]
    folder = tempfile.mkdtemp(prefix="airtime-test-sheets-")
    (spark.createDataFrame(data, f"workbook string, sheet string, sheet_row long, {cells}")
     .withColumn("modified_utc", F.lit("2028-08-01 00:00:00").cast("timestamp_ntz")).write.parquet(f"{folder}/audience_sheet_rows.parquet"))
    got = {r.sheet_row: r.line for r in jobs.copy_sheets_to_text(spark, folder).collect()}
    assert sorted(got) == [2, 3, 4, 5, 6]
    assert got[2] == got[3] == ",".join(['"x"'] * 8) and got[5] == ",".join(['"q\\"\\\\"'] * 8) and got[6] == ",".join(['""'] * 8)
