"""Loading, refreshing and comparing downloaded workbooks; all workbooks are made up for the test."""

from __future__ import annotations

import io
import tempfile
import zipfile
from xml.sax.saxutils import escape

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from recallgrid import schemas
from recallgrid.operators import changes
from recallgrid.plans import jobs
from recallgrid.plans.validation import run_validation
from recallgrid.sources.stores import ParquetStore
from recallgrid.streaming import cycles

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
NOTICE, INSPECTION, COMPANY = schemas.SOURCE_TABLES


def workbook(rows: list[dict], columns: list[str]) -> bytes:
    """One sheet without cell references; a missing value is a cell without one."""
    def row(values):
        return "<row>" + "".join("<c/>" if v is None else f'<c t="inlineStr"><is><t>{escape(v)}</t></is></c>' for v in values) + "</row>"

    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets><sheet name="a" sheetId="1" r:id="r1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                                                 '<Relationship Id="r1" Target="worksheets/s.xml"/></Relationships>')
        z.writestr("xl/worksheets/s.xml", f'<worksheet xmlns="{MAIN}"><sheetData>' + row(columns)
                   + "".join(row([r.get(c) for c in columns]) for r in rows) + "</sheetData></worksheet>")
    return out.getvalue()


def notice(no: int, name: str, **more) -> dict:
    return {"doc_no": f"2024-{no}", "doc_cycl": "1차", "prdct_nm": name, "prdct_type_nm": "식품", "plor_nm": "한국", **more}


def books(notices: list[dict], dropped: str | None = None) -> dict[str, bytes]:
    columns = {s: [c for c in schemas.SOURCE_COLUMNS[s] if c != dropped] for s in schemas.SOURCE_TABLES}
    tests = [{"doc_no": r["doc_no"], "doc_cycl": "1", "icpt_insp_artcl_cn": "납", "icpt_insp_rslt_cn": "검출"} for r in notices]
    firms = [{"doc_no": r["doc_no"], "doc_cycl": "1", "bzenty_type_nm": "제조"} for r in notices[:1]]
    return {NOTICE: workbook(notices, columns[NOTICE]), INSPECTION: workbook(tests, columns[INSPECTION]), COMPANY: workbook(firms, columns[COMPANY])}


FIRST = [notice(1, "차"), notice(2, "컵"), notice(2, "컵"), notice(3, "공")]
LATER = [notice(2, "컵"), notice(3, "큰 공", rpt_ymd="20240101"), notice(4, "꿀")]


@pytest.fixture(scope="module")
def fetched():
    """Five cycles: good, without a download, without a column, cut off, good again."""
    broken = books(LATER)
    broken[COMPANY] = broken[COMPANY][:200]
    contents = [books(FIRST), {**books(LATER), INSPECTION: None}, books(LATER, dropped="prdct_type_nm"), broken, books(LATER)]
    return [(cycle * 10 + i, cycle, source, f"file:///made-up/{source}", content)
            for cycle, content in enumerate(contents, 1) for i, (source, content) in enumerate(content.items())]


def as_table(spark, rows):
    return spark.createDataFrame(rows, "fetch_id long, cycle_id long, source_name string, uri string, content binary") \
        .withColumn("fetched_at", F.make_timestamp_ntz(F.lit(2024), F.lit(1), F.lit(1), F.col("cycle_id"), F.lit(0), F.lit(0))) \
        .select([f.name for f in schemas.WORKBOOK_FETCH])


def folder(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=prefix, dir="/tmp")


def staged(store) -> dict:
    return {t: sorted(map(str, store.read(t).collect())) for t in schemas.SOURCE_TABLES.values()}


def test_failed_load_changes_nothing(spark, fetched):
    store = ParquetStore(spark, folder("store-"))
    rows = cycles.load_downloads(as_table(spark, [r for r in fetched if r[1] == 1] + [(1, 1, NOTICE, "file:///older", b"cut")]), store)
    assert rows.count() == 4 + 4 + 1 and store.read("notice").count() == 4
    before = staged(store)
    assert cycles.load_downloads(as_table(spark, [r for r in fetched if r[1] in (2, 4)]), store).count() == 0
    assert staged(store) == before
    problems = {(r["cycle_id"], r["uri"]): r["error"] for r in store.read("failed_downloads").collect()}
    assert set(problems) == {(2, f"file:///made-up/{INSPECTION}"), (4, f"file:///made-up/{COMPANY}")}


def test_load_from_addresses(spark, fetched):
    place, store = folder("published-"), ParquetStore(spark, folder("store-"))
    listed = []
    for source, content in books(FIRST).items():
        with open(f"{place}/{len(listed)}.xlsx", "wb") as file:
            file.write(content)
        listed.append((source, f"file://{place}/{len(listed)}.xlsx"))
    cycles.load_from_addresses(spark.createDataFrame(listed * 2, "source_name string, uri string"), store)
    before = staged(store)
    assert len(before["notice"]) == 4
    with pytest.raises(OSError, match="nowhere"):
        cycles.load_from_addresses(spark.createDataFrame(listed[:2] + [(COMPANY, "file:///nowhere.xlsx")], "source_name string, uri string"), store)
    assert staged(store) == before


class _StoppingStore(ParquetStore):
    """A store that fails when the fifth cycle's tables are to be shown."""

    def switch(self, staged):
        if "risk_analysis" in staged and self.exists("risk_analysis"):
            raise OSError("stopped")
        super().switch(staged)


def test_cycles_recover_and_resume(spark, fetched):
    landing, progress, root = folder("landing-"), folder("progress-"), folder("store-")
    as_table(spark, fetched).coalesce(1).write.parquet(f"{landing}/workbook_fetch.parquet")
    # Stopped in the last cycle, after its examples were added but before its tables were shown.
    with pytest.raises(StreamingQueryException):
        cycles.run_cycles(spark, landing, _StoppingStore(spark, root), progress)
    store = ParquetStore(spark, root)
    assert store.read("notice").count() == 4 and store.read(cycles.CYCLES).count() == 4
    for _ in range(2):  # the second call finds nothing new
        found = [tuple(r) for r in cycles.run_cycles(spark, landing, store, progress).orderBy("cycle_id").collect()]
        assert found == [(1, "성공", [], 1, 6, 3, 3), (2, "실패", [INSPECTION], 1, 6, 0, 3), (3, "실패", [NOTICE], 1, 6, 0, 3),
                         (4, "실패", [COMPANY], 1, 6, 0, 3), (5, "성공", [], 5, 3, 3, 6)]
    examples = store.read("training_example").collect()
    assert sorted(r["id"] for r in examples) == list(range(1, 7))
    history = store.read("run_history").orderBy("id").collect()
    assert [r["status"] for r in history if r["process_name"] == "ETL 프로세스"] == ["성공", "실패", "실패", "실패", "성공"]
    assert sum(r["process_name"] == "데이터 검증" for r in history) == 2
    assert "lacks columns prdct_type_nm" in history[3]["error_message"]
    assert [r["prdct_nm"] for r in store.read("notice").orderBy("doc_no").collect()] == ["컵", "큰 공", "꿀"]


class _CountingStore(ParquetStore):
    """A store that counts the folders of rows that it writes."""

    written = 0

    def stage(self, df, name, partition_by=None):
        self.written += 1
        return super().stage(df, name, partition_by)


def test_cycles_are_loaded_together(spark):
    written = []
    for n in (1, 4):
        landing, store = folder("landing-"), _CountingStore(spark, folder("store-"))
        rows = [(c * 10 + i, c, source, "file:///made-up", content)
                for c in range(1, n + 1) for i, (source, content) in enumerate(books(LATER if c % 2 else FIRST).items())]
        as_table(spark, rows).coalesce(1).write.parquet(f"{landing}/workbook_fetch.parquet")
        found = [tuple(r)[3:] for r in cycles.run_cycles(spark, landing, store, folder("progress-")).orderBy("cycle_id").collect()]
        assert found == [(1, 3, 3, 3), (2, 6, 3, 6), (3, 3, 3, 9), (4, 6, 3, 12)][:n]
        written.append(store.written)
    assert written[0] == written[1]
    # Each cycle was validated as its tables alone would be.
    reports = store.read("validation_report").groupBy("report_id", "checked_at").agg(
        F.sort_array(F.collect_list(F.concat_ws(" ", "check", "subject", "metric", "value", "severity"))).alias("found"))
    reports = [r["found"] for r in reports.orderBy("checked_at").collect()]
    alone = run_validation(store).select(F.concat_ws(" ", "check", "subject", "metric", "value", "severity")).collect()
    assert len(reports) == 4 and reports[3] == sorted(r[0] for r in alone) and reports[0] != reports[3]


def test_changes_between_versions(spark):
    columns = ["doc_no", "doc_cycl", "a", "b"]
    versions = {  # made up for the test: rows as dicts, and the columns that each version has
        1: ([{"doc_no": "x", "a": "1", "b": "2"}, {"doc_no": "x", "a": "3", "b": "4"}, {"doc_no": "y", "a": None}, {"a": "no number"}], columns),
        3: ([{"doc_no": "x", "a": "1", "b": "4"}, {"doc_no": "x", "a": "3", "b": "2"}, {"doc_no": "y", "doc_cycl": "1"}], columns),
        4: ([{"doc_no": "y", "doc_cycl": "1"}, {"doc_no": "x", "a": "3"}, {"doc_no": "x", "a": "1"}, {"doc_no": "x", "a": "1"}], columns[:3]),
        9: ([{"doc_no": "y", "doc_cycl": "1", "a": "new"}], columns),
    }
    rows = spark.createDataFrame([(v, r) for v, (rs, _) in versions.items() for r in rs], "cycle_id long, cells map<string,string>")
    listed = spark.createDataFrame([(v, c) for v, (_, c) in versions.items()], "cycle_id long, columns array<string>")
    found = {tuple(map(str, r[:3])): (r[3], r[4]) for r in changes.notice_changes(rows, listed, columns).collect()}
    assert found == {("3", "x", "None"): ("changed", []), ("3", "y", "None"): ("withdrawn", []), ("3", "y", "1"): ("added", []),
                     ("9", "x", "None"): ("withdrawn", []), ("9", "y", "1"): ("changed", ["a"])}


def test_changes_equal_plain_comparison(spark, medium):
    loaded = {}
    for r in jobs.load_workbooks(spark, medium).where(F.col("source_name") == NOTICE).collect():
        loaded.setdefault(r["cycle_id"], []).append(r["cells"])
    expected, numbers = {}, sorted(loaded)
    for earlier, later in zip(numbers, numbers[1:]):
        shared = [c for c in schemas.SOURCE_COLUMNS[NOTICE] if c in loaded[earlier][0] and c in loaded[later][0]]
        sides = [{}, {}]
        for side, version in zip(sides, (earlier, later)):
            for cells in loaded[version]:
                if cells["doc_no"] is not None:
                    side.setdefault((cells["doc_no"], cells["doc_cycl"]), set()).add(tuple(cells[c] for c in shared))
        for key in sides[0].keys() | sides[1].keys():
            a, b = sides[0].get(key), sides[1].get(key)
            if a != b:
                differing = sorted(c for i, c in enumerate(shared) if {r[i] for r in a} != {r[i] for r in b}) if a and b else []
                expected[(later, *key)] = ("added" if not a else "withdrawn" if not b else "changed", differing)
    found = {tuple(r[:3]): (r[3], r[4]) for r in jobs.notice_changes(spark, medium).collect()}
    assert found == expected and found
