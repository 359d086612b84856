"""Example inputs compare as JSON values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from recallgrid.functions.jsontext import accept_repeated_keys, json_identity

EQUAL = [
    ["1", "1.0", "1e0", "10E-1", " 1.00 ", "0.1e+1"], ["-0", "0", "0.000", "0e5"], ["1e400", "10e399"], ['"1"', r'"1"'], ['"n1e0"'],
    ["123456789012345678901234567890123456789012.5", "1234567890123456789012345678901234567890125e-1"],
    ["123456789012345678901234567890123456789012.25"],
    ['{"a": 1, "b": [2.50, "x\\"1"]}', '{"b":[25e-1,"x\\u00221"],"a":1.0}', '{"a": 7, "b": [2.5, "x\\"1"], "a": 1}'],
    ["01"], ["1."], ["1 2"], ["[1,2]", "[ 1.0 , 2 ]"], ["[12]"], ["null", " null"], ["{}"], [""], ['"' + r"가" * 3000 + '"', '"' + "가" * 3000 + '"'],
]


def test_equal_values_share_an_identity(spark):
    accept_repeated_keys(spark)
    rows = spark.createDataFrame([(i, t) for i, texts in enumerate(EQUAL) for t in texts] + [(-1, None)], "n int, text string")
    found = rows.select("n", "text", json_identity(rows["text"]).alias("identity")).collect()
    by_group = {}
    for r in found:
        by_group.setdefault(r["n"], set()).add(r["identity"])
    assert by_group.pop(-1) == {None}
    assert {n: len(keys) for n, keys in by_group.items()} == {n: 1 for n in by_group}
    assert len({k for keys in by_group.values() for k in keys}) == len(EQUAL)


def test_plain_objects_equal_their_other_spellings(spark):
    # Made up for the test, the broken texts too.
    texts = ['{"a":"x","b":null}', '{"b" : null, "a" : "\\u0078"}', '{"a":1,"a":"x","b":null}', '{"a":"x","b":null} ,', '{"a":"x","b":0}', '{"a":"x""b":null}']
    accept_repeated_keys(spark)
    found = [r[0] for r in spark.createDataFrame(enumerate(texts), "i int, t string").orderBy("i").select(json_identity(F.col("t"))).collect()]
    assert found[0] == found[1] == found[2] and len(set(found)) == 4
    assert found[0].startswith("k") and found[3] == "t" + texts[3]
