"""Decoding a hand-built workbook and reading it as rows."""

from __future__ import annotations

import io
import zipfile

from recallgrid.sources.workbooks import workbook_rows
from recallgrid.sources.xlsx import decode_files

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _sheet(rows_xml: str) -> str:
    return f'<worksheet xmlns="{MAIN}"><sheetData>{rows_xml}</sheetData></worksheet>'


def make_workbook() -> bytes:
    """A made-up two-sheet workbook covering each kind of stored cell."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml",
                   f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
                   '<sheet name="data" sheetId="1" r:id="rId1"/>'
                   '<sheet name="notes" sheetId="2" r:id="rId2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
                   '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml",
                   f'<sst xmlns="{MAIN}"><si><t>doc_no</t></si><si><t>doc_cycl</t></si>'
                   '<si><r><t>prdct</t></r><r><t>_nm</t></r></si><si><t>2024-0000000001</t></si>'
                   '<si><t>N/A</t></si></sst>')
        z.writestr("xl/styles.xml",
                   f'<styleSheet xmlns="{MAIN}"><numFmts count="1">'
                   '<numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/></numFmts>'
                   '<cellXfs count="3"><xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="14"/></cellXfs>'
                   '</styleSheet>')
        z.writestr("xl/worksheets/sheet1.xml", _sheet(
            '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c>'
            '<c r="C1" t="s"><v>2</v></c><c r="D1" t="inlineStr"><is><t>mnftr_ymd</t></is></c>'
            '<c r="E1" t="s"><v>0</v></c></row>'
            '<row r="2"><c r="A2" t="s"><v>3</v></c><c r="B2"><v>3000000000</v></c>'
            '<c r="C2" t="str"><f>A2</f><v>완구</v></c><c r="D2" s="1"><v>45123</v></c>'
            '<c r="E2" t="b"><v>1</v></c></row>'
            '<row r="3"><c r="A3" t="s"><v>4</v></c><c r="C3" t="e"><v>#N/A</v></c></row>'))
        z.writestr("xl/worksheets/sheet2.xml", _sheet('<row r="1"><c r="A1" t="inlineStr"><is><t>note</t></is></c></row>'))
    return buf.getvalue()


def test_decode_and_read_rows(spark):
    files = spark.createDataFrame([(7, make_workbook()), (8, b"not a zip")],
                                  "file_id long, content binary")
    cells = decode_files(files)
    errors = cells.where("error IS NOT NULL").collect()
    assert [r.file_id for r in errors] == [8]
    good = cells.where("error IS NULL").drop("error")
    got = {(r.sheet_no, r.row_no, r.col_no): (r.cell_kind, r.is_date, r.cell_text) for r in good.collect()}
    assert got[(1, 1, 3)] == ("s", False, "prdct_nm")
    assert got[(1, 2, 2)] == ("n", False, "3000000000")
    assert got[(1, 2, 3)] == ("str", False, "완구")
    assert got[(1, 2, 4)] == ("n", True, "45123")
    assert got[(1, 2, 5)] == ("b", False, "1")
    assert got[(1, 3, 3)] == ("e", False, "#N/A")
    assert got[(2, 1, 1)] == ("inlineStr", False, "note")
    landed = spark.createDataFrame([(7, "위해상품")], "file_id long, source_name string")
    rows = {r.row_no: dict(r.cells) for r in workbook_rows(landed, good).collect()}
    assert rows[2] == {"doc_no": "2024-0000000001", "doc_cycl": "3000000000", "prdct_nm": "완구",
                       "mnftr_ymd": "2023-07-16", "doc_no.1": "true"}
    assert rows[3] == {"doc_no": None, "doc_cycl": None, "prdct_nm": None, "mnftr_ymd": None,
                       "doc_no.1": None}


def test_ingest_from_landing_folder(spark):
    import os
    import tempfile
    root = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    os.makedirs(f"{root}/위해상품")
    path = f"{root}/위해상품/a.xlsx"
    with open(path, "wb") as fh:
        fh.write(make_workbook())
    from recallgrid.sources.xlsx import ingest_landed_files
    landed = spark.createDataFrame([(1, "위해상품", f"file://{path}")], "file_id long, source_name string, uri string")
    cells = ingest_landed_files(spark, landed, root)
    # Twelve stored cells on the first sheet and one on the notes sheet.
    assert cells.where("error IS NULL").count() == 13


def test_normalize_nulls(spark):
    from recallgrid.sources.workbooks import normalize_nulls
    df = spark.createDataFrame([(float("nan"), "N/A", "-"), (1.5, "x", None)], "a double, b string, c string")
    assert [tuple(r) for r in normalize_nulls(df).collect()] == [(None, None, "-"), (1.5, "x", None)]


def test_refresh_from_raw_workbooks(spark):
    import os
    import tempfile
    from recallgrid.sources.stores import ParquetStore
    from recallgrid.streaming.refresh import run_refresh
    root = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    path = f"{root}/a.xlsx"
    with open(path, "wb") as fh:
        fh.write(make_workbook())
    landed = spark.createDataFrame(
        [(1, "위해상품", f"file://{path}", None, None, None, None)],
        "file_id long, source_name string, uri string, snapshot_at timestamp_ntz, "
        "landed_at timestamp_ntz, byte_size long, content_sha256 string")
    landed.coalesce(1).write.parquet(f"{root}/staging")
    import glob
    import shutil
    for i, part in enumerate(glob.glob(f"{root}/staging/*.parquet")):
        shutil.copy(part, f"{root}/landed_file-{i}.parquet")
    store = ParquetStore(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp"))
    hist = run_refresh(spark, root, None, store, tempfile.mkdtemp(prefix="progress-", dir="/tmp"),
                       files_root=root)
    statuses = sorted(r.process_name for r in hist.collect())
    assert len(statuses) == 2
    assert store.read("notice").count() == 2
    assert os.path.exists(path)
