"""Reading the free-text dates of recall notices.

Notice dates arrive as ``yyyy-MM-dd``, ``yyyyMMdd``, ``yyyy.MM.dd``,
date-times or words (for example '즉시', "immediately").  Each format is
recognised by its exact shape first, so a value is never read under a
format it does not have.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (format name, shape of the text, parse pattern), tried in order.
DATE_FORMATS = [
    ("yyyy-MM-dd", r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    ("yyyyMMdd", r"^\d{8}$", "yyyyMMdd"),
    ("yyyy.MM.dd", r"^\d{4}\.\d{2}\.\d{2}$", "yyyy.MM.dd"),
    ("yyyy-MM-dd HH:mm:ss", r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss"),
]


def date_format_of(text: Column) -> Column:
    """Name of the recognised format; 'null' or 'text' otherwise."""
    expr = F.when(text.isNull(), F.lit("null"))
    for name, shape, _ in DATE_FORMATS:
        expr = expr.when(text.rlike(shape), F.lit(name))
    return expr.otherwise(F.lit("text"))


def parse_notice_date(text: Column) -> Column:
    """The calendar date of a notice date text, or NULL when unreadable."""
    expr = None
    for _, shape, pattern in DATE_FORMATS:
        parsed = F.to_date(F.try_to_timestamp(text, F.lit(pattern)))
        expr = F.when(text.rlike(shape), parsed) if expr is None else expr.when(text.rlike(shape), parsed)
    return expr
