"""Decoding .xlsx workbooks into cells on the executors.

An .xlsx file is a zip of XML parts.  Each file is decoded by one task
(a zip cannot be split), emitting one row per stored cell in the same shape
as the ``sheet_cell`` table: file, sheet, row, column, cell kind, whether
the number is styled as a date, and the stored text.  Shared strings are
resolved, rich-text runs joined, and formula cells keep their cached value.
Sheets are parsed row by row: beside the file's bytes, only its shared strings
and a block of cells are in memory.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
import xml.etree.ElementTree as ET
from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Executors run this module's Python functions without the package
# installed, so they travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "pr": "http://schemas.openxmlformats.org/package/2006/relationships"}
# Built-in number formats that display dates or times.
BUILTIN_DATE_FORMATS = set(range(14, 23)) | {45, 46, 47}

#: Cells that leave a task together; no more are held at a time.
CELLS_AT_A_TIME = 20_000

CELL_SCHEMA = ("file_id long, sheet_no int, row_no int, col_no int, cell_kind string, "
               "is_date boolean, cell_text string, error string")


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _text(el) -> str:
    """The text of a string item: its own and that of its runs, without phonetic guides."""
    parts = el.findall("m:t", NS) + el.findall("m:r/m:t", NS)
    return "".join(t.text or "" for t in parts)


def _is_date_format(code: str) -> bool:
    cleaned = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code)
    return bool(re.search(r"[ymdhs]", cleaned, re.IGNORECASE))


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ET.fromstring(z.read("xl/styles.xml"))
    custom = {int(f.get("numFmtId")): f.get("formatCode", "")
              for f in root.iterfind("m:numFmts/m:numFmt", NS)}
    dates = set()
    for i, xf in enumerate(root.iterfind("m:cellXfs/m:xf", NS)):
        fmt = int(xf.get("numFmtId", "0"))
        if fmt in BUILTIN_DATE_FORMATS or (fmt in custom and _is_date_format(custom[fmt])):
            dates.add(i)
    return dates


def _sheet_paths(z: zipfile.ZipFile) -> list[str]:
    book = ET.fromstring(z.read("xl/workbook.xml"))
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iterfind("pr:Relationship", NS)}
    paths = []
    for sheet in book.iterfind("m:sheets/m:sheet", NS):
        target = targets[sheet.get(f"{{{NS['r']}}}id")]
        paths.append(target.lstrip("/") if target.startswith("/") else "xl/" + target)
    return paths


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    with z.open("xl/sharedStrings.xml") as part:
        return [_text(item) for item in _elements(part, "si")]


def _elements(part, tag: str):
    """The elements of one tag in a part, one at a time; each is dropped after its use."""
    parents = []
    for event, element in ET.iterparse(part, events=("start", "end")):
        if event == "start":
            parents.append(element)
            continue
        parents.pop()
        if element.tag == f"{{{NS['m']}}}{tag}":
            yield element
            parents[-1].remove(element)


def decode_workbook(file_id: int, content: bytes) -> Iterator[tuple]:
    """All stored cells of one workbook as cell rows, read piece by piece."""
    z = zipfile.ZipFile(io.BytesIO(content))
    shared = _shared_strings(z)
    dates = _date_styles(z)
    for sheet_no, path in enumerate(_sheet_paths(z), start=1):
        row_no = 0
        with z.open(path) as part:
            for row in _elements(part, "row"):
                # References are optional: without one, a row or cell follows the one before.
                row_no = int(row.get("r", row_no + 1))
                col_no = 0
                for c in row.iterfind("m:c", NS):
                    col_no = _col_index(c.get("r")) if c.get("r") else col_no + 1
                    kind = c.get("t", "n")
                    v = c.find("m:v", NS)
                    if kind == "inlineStr":
                        is_el = c.find("m:is", NS)
                        text = _text(is_el) if is_el is not None else None
                    elif v is None:
                        continue
                    elif kind == "s":
                        text = shared[int(v.text)]
                    else:
                        text = v.text
                    is_date = kind == "n" and int(c.get("s", "0")) in dates
                    yield (file_id, sheet_no, row_no, col_no, kind, is_date, text, None)


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["file_id", "sheet_no", "row_no", "col_no", "cell_kind", "is_date", "cell_text", "error"]
    for pdf in batches:
        out = []
        for file_id, content in zip(pdf["file_id"], pdf["content"]):
            content = bytes(content)
            try:
                # A first pass finds out whether all of the file can be read, as no cell may go out of one that can't.
                deque(decode_workbook(int(file_id), content), maxlen=0)
            except Exception as exc:  # an unreadable file yields one error row
                out.append((int(file_id), None, None, None, None, None, None, f"{type(exc).__name__}: {exc}"))
                continue
            for cell in decode_workbook(int(file_id), content):
                out.append(cell)
                if len(out) >= CELLS_AT_A_TIME:
                    yield pd.DataFrame(out, columns=columns)
                    out = []
        yield pd.DataFrame(out, columns=columns)


def decode_files(files: DataFrame) -> DataFrame:
    """Cells of every file in ``files`` (columns ``file_id``, ``content``).

    Returns the cell rows plus an ``error`` column, set (with NULL cell
    fields) on one row for each file that could not be decoded.
    """
    return files.select("file_id", "content").mapInPandas(_decode_batches, CELL_SCHEMA)


def landed_file_contents(spark, landed: DataFrame, landing_root: str) -> DataFrame:
    """``landed`` joined with the bytes of its files under ``landing_root``.

    The binary file source lists the landing folder on the executors'
    storage; only files recorded in ``landed`` are kept (joined on uri).
    """
    raw = spark.read.format("binaryFile").option("recursiveFileLookup", "true") \
        .option("pathGlobFilter", "*.xlsx").load(landing_root) \
        .select(_same_file(F.col("path")).alias("_file"), "content")
    return landed.withColumn("_file", _same_file(F.col("uri"))).join(raw, "_file").drop("_file")


def _same_file(uri):
    """One spelling per local file uri ('file:///x' and 'file:/x' agree)."""
    return F.regexp_replace(uri, "^file:/+", "file:/")


def ingest_landed_files(spark, landed: DataFrame, landing_root: str) -> DataFrame:
    """Cells of every landed workbook (with ``error`` set for undecodable files)."""
    return decode_files(landed_file_contents(spark, landed, landing_root))
