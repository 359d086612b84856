"""Small hand-built recall tables reaching every grade and text rule.

All rows are made up for the tests.
"""

from __future__ import annotations

from recallgrid import schemas
from recallgrid.sources.tables import RecallSources


def _notice(doc_no, cycl, name, ptype, country, code, action):
    return (doc_no, cycl, name, ptype, country, None, None, None, None, action, code, None, None, None)


NOTICE_ROWS = [
    _notice("N1", 1, "김치", "식품", "한국", "1", "회수A"),
    _notice("N1", 2, "김치", "식품", "한국", "21", "회수A"),
    _notice("N2", 1, "간장", "식품", "중국", "32", "회수B"),
    _notice("N3", 1, "완구", "공산품", "중국", "3", None),
    _notice("N4", 1, "컵", "공산품", "일본", "4", "회수C"),
    _notice("N5", 1, "사탕", "식품", "미국", None, None),
    _notice("N6", 1, None, "식품", "한국", "1", None),
    _notice("N7", 1, "차", None, "한국", "1", None),
    _notice("N8", 1, "차", "식품", None, "1", None),
    _notice(None, 1, "두부", "식품", "한국", "2", None),
]

INSPECTION_ROWS = [
    ("N1", 1, "대장균", None, "양성"),
    ("N1", 1, "납 및 세균수", None, "초과"),
    ("N2", 1, "보존료", None, "소브산 검출"),
    ("N2", 1, "합성착색료", None, "타르 불검출"),
    ("N2", 1, "보존료", None, "0.8g/kg"),
    ("N3", 1, "카드뮴", None, "90mg/kg"),
    ("N3", 1, None, None, "부적합"),
    ("N4", 1, "산가", None, ""),
    ("N4", 1, "산가", None, "5.0"),
    ("N4", 1, "산가", None, None),
    ("N5", 1, "금속성 이물", None, "확인"),
    ("N5", 1, "유리 이물", None, "확인"),
    ("N9", 1, "세균", None, "초과"),
    (None, 1, "세균", None, "초과"),
]

COMPANY_ROWS = [
    ("N1", 1, "제조", "갑", None, None),
    ("N1", 1, "제조", "을", None, None),
    ("N1", 1, "판매", "병", None, None),
    ("N1", 2, "제조", "갑", None, None),
    ("N2", 1, "수입", "정", None, None),
]

EXPECTED_SENTENCES = {
    ("대장균", "양성"): "미생물 오염(대장균) 기준치 초과로 인한 회수",
    ("납 및 세균수", "초과"): "미생물 오염(납 및 세균수) 기준치 초과로 인한 회수",
    ("보존료", "소브산 검출"): "합성보존료(소브산) 검출로 인한 회수",
    ("합성착색료", "타르 불검출"): "합성보존료(타르 불) 검출로 인한 회수",
    ("보존료", "0.8g/kg"): "합성보존료 기준치 초과로 인한 회수",
    ("카드뮴", "90mg/kg"): "중금속(카드뮴) 기준치 초과로 인한 회수",
    (None, "부적합"): "검사결과 부적합",
    ("산가", ""): "회수C",
    ("산가", "5.0"): "산가 기준 부적합으로 인한 회수",
    ("금속성 이물", "확인"): "이물질 혼입으로 인한 회수",
    ("유리 이물", "확인"): "이물질 혼입으로 인한 회수",
}


def golden_sources(spark) -> RecallSources:
    return RecallSources(
        notice=spark.createDataFrame(NOTICE_ROWS, schemas.NOTICE),
        inspection=spark.createDataFrame(INSPECTION_ROWS, schemas.INSPECTION),
        company=spark.createDataFrame(COMPANY_ROWS, schemas.COMPANY),
    )
