"""Bag comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import json
import math

import duckdb

TABLES = ["notice", "inspection", "company", "run_history", "training_example",
          "landed_file", "sheet_cell"]


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, json_col=False):
    if v is None:
        return None
    if json_col and isinstance(v, str):
        try:
            return ("json", json.dumps(json.loads(v), sort_keys=True, ensure_ascii=False))
        except ValueError:
            return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalize(rows, cols, json_cols=()):
    out = []
    for r in rows:
        out.append(tuple(_norm(v, c in json_cols) for v, c in zip(r, cols)))
    return sorted(out, key=repr)


def assert_same_bag(spark_df, folder: str, sql: str, json_cols=()):
    cols, expected = duck(folder, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    actual = [tuple(r) for r in spark_df.collect()]
    a = normalize(actual, cols, json_cols)
    e = normalize(expected, cols, json_cols)
    assert len(a) == len(e), (len(a), len(e))
    if a != e:
        diff = [x for x in a if x not in set(e)][:5]
        raise AssertionError(f"rows differ, e.g. {diff}")
