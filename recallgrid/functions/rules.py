"""Risk grading and recall-reason text rules as Spark column expressions.

Every rule compiles to a ``when`` chain of built-in expressions, so the
rules run inside whole-stage code generation with no Python on the rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Risk grades, highest first: (substring of the recall code, grade).
# The first code substring found decides; anything else (and NULL) is normal.
GRADE_RULES = [("1", "위험"), ("2", "주의"), ("3", "관심")]
NORMAL_GRADE = "정상"
ALLOWED_GRADES = ["위험", "주의", "관심", "정상"]

# English labels of the grades for cross-tab columns.
GRADE_LABELS = [("위험", "danger"), ("주의", "caution"), ("관심", "watch"), ("정상", "normal")]

# Keyword lists of the recall-reason rules (exact substrings of the item).
MICROBIAL_WORDS = ["대장균", "황색포도상구균", "세균", "리스테리아"]
HEAVY_METAL_WORDS = ["중금속", "납", "카드뮴"]
PRESERVATIVE_WORDS = ["보존료", "합성"]
DETECTED_WORD = "검출"
FOREIGN_MATTER_WORD = "이물"
DEFAULT_REASON = "검사결과 부적합"

# Rule number -> rule name, in the order the rules are tried.
REASON_RULE_NAMES = [
    (1, "fallback"),
    (2, "microbial"),
    (3, "heavy_metal"),
    (4, "preservative_detected"),
    (5, "preservative_limit"),
    (6, "foreign_matter"),
    (7, "other"),
]

# Characters Python's str.strip() removes: the Unicode white space set,
# including U+001C..U+001F, U+0085, U+00A0 and U+3000.
UNICODE_SPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x20\\x85\\xA0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)


def hazard_flag(code: Column) -> Column:
    """1 when the recall code is present, else 0."""
    return code.isNotNull().cast("int")


def risk_grade(code: Column, rules=GRADE_RULES, default: str = NORMAL_GRADE) -> Column:
    """Grade by the first rule whose substring the code contains.

    Substrings are compared by code point, so ``21`` grades as the ``1``
    rule and a full-width digit matches nothing.
    """
    text = code.cast("string")
    expr = None
    for token, grade in rules:
        cond = F.coalesce(text.contains(token), F.lit(False))
        expr = F.when(cond, F.lit(grade)) if expr is None else expr.when(cond, F.lit(grade))
    return expr.otherwise(F.lit(default))


def contains_any(text: Column, words: list[str]) -> Column:
    """True when the text holds any of the words; NULL text gives False."""
    return F.coalesce(reduce(lambda a, b: a | b, [text.contains(w) for w in words]),
                      F.lit(False))


def is_blank(text: Column) -> Column:
    """NULL or the empty string; white space alone is not blank."""
    return text.isNull() | (text == F.lit(""))


def default_if_blank(text: Column, default: Column | str) -> Column:
    default_col = default if isinstance(default, Column) else F.lit(default)
    return F.when(is_blank(text), default_col).otherwise(text)


def strip_unicode(text: Column) -> Column:
    """Remove Unicode white space at both ends (Python ``str.strip``)."""
    pattern = f"^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$"
    return F.regexp_replace(text, pattern, "")


def text_before(text: Column, token: str) -> Column:
    """Text before the first occurrence of ``token``, stripped."""
    return strip_unicode(F.substring_index(text, token, 1))


def reason_rule(item: Column, result: Column) -> Column:
    """Number (1..7) of the first recall-reason rule matching the row."""
    preservative = contains_any(item, PRESERVATIVE_WORDS)
    return (
        F.when(is_blank(item) | is_blank(result), F.lit(1))
        .when(contains_any(item, MICROBIAL_WORDS), F.lit(2))
        .when(contains_any(item, HEAVY_METAL_WORDS), F.lit(3))
        .when(preservative & contains_any(result, [DETECTED_WORD]), F.lit(4))
        .when(preservative, F.lit(5))
        .when(contains_any(item, [FOREIGN_MATTER_WORD]), F.lit(6))
        .otherwise(F.lit(7))
    )


def recall_reason(item: Column, result: Column, action: Column) -> Column:
    """The recall-reason sentence of the first matching rule."""
    rule = reason_rule(item, result)
    return (
        F.when(rule == 1, default_if_blank(action, DEFAULT_REASON))
        .when(rule == 2, F.concat(F.lit("미생물 오염("), item, F.lit(") 기준치 초과로 인한 회수")))
        .when(rule == 3, F.concat(F.lit("중금속("), item, F.lit(") 기준치 초과로 인한 회수")))
        .when(rule == 4, F.concat(F.lit("합성보존료("), text_before(result, DETECTED_WORD),
                                  F.lit(") 검출로 인한 회수")))
        .when(rule == 5, F.lit("합성보존료 기준치 초과로 인한 회수"))
        .when(rule == 6, F.lit("이물질 혼입으로 인한 회수"))
        .otherwise(F.concat(item, F.lit(" 기준 부적합으로 인한 회수")))
    )


def success_class(status: Column) -> Column:
    """Display class of a run status: only the exact success word succeeds."""
    return F.when(F.coalesce(status == F.lit("성공"), F.lit(False)), F.lit("status-success")) \
        .otherwise(F.lit("status-error"))


# Run statuses, current words and legacy English ones.
SUCCESS_STATUSES = ["성공", "success"]
FAILURE_STATUSES = ["실패", "error"]
ETL_PROCESS = "ETL 프로세스"
VALIDATION_PROCESS = "데이터 검증"
STATUS_SUCCESS = "성공"
STATUS_FAILURE = "실패"
