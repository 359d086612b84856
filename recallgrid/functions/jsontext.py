"""JSON construction and comparison of example inputs."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Keys of an example's input object, in writing order, with the analysis
# column each one takes its value from.
INPUT_KEYS = [
    ("제품명", "product_name"),
    ("제조국", "country"),
    ("제품유형", "product_type"),
    ("제조일자", "manufactured_on"),
    ("유통기한", "shelf_life"),
    ("검사결과", "inspection_result"),
    ("업체유형", "company_type"),
    ("위험도등급", "risk_grade"),
]
GRADE_KEY = "위험도등급"


def input_json(prefix: str = "") -> Column:
    """The example input object: all eight keys, NULL written as null."""
    fields = [F.col(prefix + col).cast("string").alias(key) for key, col in INPUT_KEYS]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


#: A string, a number, or whatever stands between them in a JSON text.
JSON_PARTS = r'(?s)"[^"\\]*+(?:\\.[^"\\]*+)*+"|-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|[^"0-9-]+|.'


_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_PAIR = rf'\s*+{_STRING}\s*+:\s*+(?:{_STRING}|null|true|false)\s*+'
#: One JSON object that holds strings, booleans and nulls only, as example inputs do.
PLAIN_OBJECT = rf'(?s)^\s*+\{{{_PAIR}(?:,{_PAIR})*+\}}\s*+$'


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let objects with a repeated key parse, with its last value, as most parsers do."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def canonical_json(text: Column) -> Column:
    """A canonical text of a JSON value: keys sorted, escapes decoded,
    spacing removed.  NULL for NULL or unparseable text."""
    parsed = lambda t: F.to_json(F.try_parse_json(t))
    canon = parsed(text)
    # The parser ignores what follows a value, so the value must also fill an array and an object.
    alone = (parsed(F.concat(F.lit("["), text, F.lit("]"))) == F.concat(F.lit("["), canon, F.lit("]"))) \
        & F.try_parse_json(F.concat(F.lit('{"k":'), text, F.lit("}"))).isNotNull()
    return F.when(alone, canon)


def _exact_number(number: Column) -> Column:
    """One spelling per value of a JSON number: its digits without outer zeros, and an exponent."""
    part = lambda group: F.regexp_extract(number, r"^(-?)([0-9]+)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?$", group)
    digits = F.regexp_replace(F.concat(part(2), part(3)), "^0+", "")
    short = F.regexp_replace(digits, "0+$", "")
    # An exponent is kept exact up to 18 digits.
    exponent = F.coalesce(part(4).try_cast("decimal(18,0)"), F.lit(0)) - F.length(part(3)) + F.length(digits) - F.length(short)
    return F.when(short == "", "0").otherwise(F.concat(part(1), short, F.lit("e"), exponent.cast("string")))


def json_identity(text: Column) -> Column:
    """Grouping key of an input text: the same for texts that parse to equal JSON values, with
    numbers compared exactly (1, 1.0 and 1e0 agree).  Texts that don't parse compare exactly."""
    # Strings and numbers are told apart by a letter, so that numbers can be kept as strings.
    def part(p: Column) -> Column:
        return F.when(p.startswith('"'), F.concat(F.lit('"s'), F.substring(p, 2, 1 << 30))) \
            .when(p.rlike("^-?[0-9]"), F.concat(F.lit('"n'), _exact_number(p), F.lit('"'))).otherwise(p)

    marked = F.array_join(F.transform(F.regexp_extract_all(text, F.lit(JSON_PARTS), F.lit(0)), part), "")
    canon = F.to_json(F.try_parse_json(marked))
    with_numbers = F.when(canonical_json(text).isNotNull() & canon.isNotNull(), F.concat(F.lit("j"), canon))
    # Most inputs are plain objects: a single value for certain, and without numbers to mark.
    return F.coalesce(
        F.when(text.rlike(PLAIN_OBJECT), F.concat(F.lit("k"), F.to_json(F.try_parse_json(text))))
        .when(canonical_json(text).rlike(PLAIN_OBJECT), F.concat(F.lit("k"), canonical_json(text)))
        .otherwise(with_numbers), F.concat(F.lit("t"), text))
