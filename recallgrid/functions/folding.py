"""Folded text equality: case-, accent- and trailing-space-insensitive.

Two texts are equal under folding when, after canonical decomposition (NFD),
dropping combining marks, full Unicode case folding and removing trailing
U+0020 spaces, they are identical.  Leading spaces, compatibility forms such
as full-width digits and enclosed characters still differ.  Spark has no
built-in Unicode normalisation, so the key is computed by an Arrow-batched
pandas UDF; grouping and joining on the key stay in Spark.
"""

from __future__ import annotations

import sys

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle

# Executors run this module's Python functions without the package
# installed, so they travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fold_text_value(text: str | None) -> str | None:
    """The folding key of one text (NULL stays NULL)."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text)
    unmarked = "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M"))
    return unmarked.casefold().rstrip(" ")


@F.pandas_udf(T.StringType())
def _fold_udf(texts: pd.Series) -> pd.Series:
    # Values repeat heavily (types, countries), so fold each distinct one once.
    values = texts.tolist()
    keys: dict[str, str | None] = {}
    out = []
    for v in values:
        if v is None or v != v:
            out.append(None)
            continue
        if v not in keys:
            keys[v] = fold_text_value(v)
        out.append(keys[v])
    return pd.Series(out, dtype=object)


def fold_key(text: Column | str) -> Column:
    """Column of folding keys for ``text``.

    For pure ASCII text the decomposition and mark removal change nothing
    and case folding is lower-casing, so the key is computed in the JVM;
    only text with other characters goes to the Python function.  Both
    paths give the same key for the same text.
    """
    col = F.col(text) if isinstance(text, str) else text
    is_ascii = col.rlike("^[\\x00-\\x7F]*$")
    ascii_key = F.rtrim(F.lower(col))
    # Python functions are evaluated for every row of their batch, so ASCII
    # rows hand it NULL, which costs nothing to fold.
    return F.when(is_ascii, ascii_key).otherwise(_fold_udf(F.when(~is_ascii, col)))


def with_fold_key(df: DataFrame, column: str, out: str) -> DataFrame:
    """``df`` with ``out`` = folding key of ``column``.

    Rows whose text is ASCII (or NULL) get the key from JVM expressions and
    never reach Python.  Other rows are keyed by joining the folding keys of
    their distinct texts, so Python runs once per distinct non-ASCII text.
    """
    col = F.col(column)
    is_ascii = col.rlike("^[\\x00-\\x7F]*$")
    fast = df.where(col.isNull() | is_ascii) \
        .withColumn(out, F.rtrim(F.lower(col)))
    slow = df.where(col.isNotNull() & ~is_ascii)
    # A non-NULL text never folds to NULL; the coalesce keeps the optimiser
    # from pushing an inferred NULL check on the key below the distinct,
    # which would run the Python function once per row.
    keys = slow.select(column).distinct() \
        .withColumn(out, F.coalesce(_fold_udf(F.col(column)), F.lit("")))
    return fast.unionByName(slow.join(keys, column, "left"))
