"""Decoded workbook cells -> rows, column types and header checks.

Cells arrive one row per stored cell (file, sheet, row, column, kind,
date style, text), as an xlsx decoder emits them.  A workbook is read the
way a spreadsheet loader reads it: first sheet only, first row as header,
NA tokens and error cells as NULL.  Every step groups by (file, row) or by
(file, column), never by file alone, so one very large workbook is spread
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas

# Cell texts read as missing values (the spreadsheet loader's default NA
# tokens).  A lone '-' is ordinary text.
NA_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]
# Day 0 of spreadsheet day serials.
DAY_SERIAL_EPOCH = "1899-12-30"
FIRST_SHEET = 1
HEADER_ROW = 1


def first_sheet(cells: DataFrame) -> DataFrame:
    return cells.where(F.col("sheet_no") == F.lit(FIRST_SHEET))


def readable_file_ids(cells: DataFrame) -> DataFrame:
    """Files with at least one cell on the first sheet."""
    return first_sheet(cells).select("file_id").distinct()


def is_missing(cells_kind: Column, text: Column) -> Column:
    return (cells_kind == F.lit("e")) | text.isNull() | text.isin(NA_TOKENS)


def cell_value(kind: Column | None = None, is_date: Column | None = None,
               text: Column | None = None) -> Column:
    """The text a cell contributes to its row, or NULL."""
    kind = F.col("cell_kind") if kind is None else kind
    is_date = F.col("is_date") if is_date is None else is_date
    text = F.col("cell_text") if text is None else text
    serial = F.floor(text.try_cast("double")).cast("int")
    as_date = F.date_format(F.date_add(F.lit(DAY_SERIAL_EPOCH).cast("date"), serial), "yyyy-MM-dd")
    return (F.when(is_missing(kind, text), F.lit(None).cast("string"))
            .when((kind == F.lit("n")) & is_date, as_date)
            .when(kind == F.lit("b"),
                  F.when(text.isin("1", "TRUE", "true", "True"), F.lit("true")).otherwise(F.lit("false")))
            .otherwise(text))


def normalize_nulls(df: DataFrame, na_tokens: list[str] = NA_TOKENS) -> DataFrame:
    """NaN in floating columns and NA tokens in text columns become NULL."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() in ("double", "float"):
            c = F.when(~F.isnan(c), c)
        elif f.dataType.typeName() == "string":
            c = F.when(~c.isin(na_tokens), c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def header_names(cells: DataFrame) -> DataFrame:
    """(file_id, col_no, column_name) for every column of every readable file.

    Columns run from 1 to the widest used column of the file's first sheet.
    A column without a header cell is named 'Unnamed: k-1'; the second,
    third .. use of a name gets '.1', '.2' .., or the next number that gives a
    name no other column of the file has.
    """
    sheet = first_sheet(cells)
    width = sheet.groupBy("file_id").agg(F.max("col_no").alias("_w"))
    cols = width.select("file_id", F.explode(F.sequence(F.lit(1), F.col("_w"))).alias("col_no"))
    heads = sheet.where(F.col("row_no") == F.lit(HEADER_ROW)) \
        .select("file_id", "col_no", F.col("cell_text").alias("_h"))
    named = cols.join(heads, ["file_id", "col_no"], "left").withColumn(
        "_name", F.coalesce(F.col("_h"), F.concat(F.lit("Unnamed: "), (F.col("col_no") - 1).cast("string"))))
    use = F.row_number().over(Window.partitionBy("file_id", "_name").orderBy("col_no")) - 1
    columns = named.withColumn("_use", use).groupBy("file_id").agg(
        F.array_sort(F.collect_list(F.struct("col_no", "_name", "_use"))).alias("_cols"))
    # Names are given from left to right; a sheet has at most 16,384 columns.
    taken = F.transform("_cols", lambda c: c["_name"])

    def name_next(given, c):
        numbered = F.transform(F.sequence(c["_use"], c["_use"] + F.size(taken)),
                               lambda k: F.concat(c["_name"], F.lit("."), k.cast("string")))
        free = F.element_at(F.array_except(numbered, F.concat(taken, given)), 1)
        return F.concat(given, F.array(F.when(c["_use"] == 0, c["_name"]).otherwise(free)))

    names = F.aggregate("_cols", F.array().cast("array<string>"), name_next)
    return columns.select("file_id", F.explode(F.arrays_zip(F.transform("_cols", lambda c: c["col_no"]).alias("col_no"),
                                                            names.alias("column_name"))).alias("_c")) \
        .select("file_id", "_c.col_no", "_c.column_name")


def workbook_rows(landed: DataFrame, cells: DataFrame) -> DataFrame:
    """One row per data row of each readable file with a map of all its
    header names to cell values (absent cells as NULL)."""
    sheet = first_sheet(cells)
    row_cells = sheet.where(F.col("row_no") > F.lit(HEADER_ROW)).groupBy("file_id", "row_no").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("col_no"), cell_value()))).alias("_vals"))
    names = header_names(cells).groupBy("file_id").agg(
        F.array_sort(F.collect_list(F.struct("col_no", "column_name"))).alias("_cols"))
    joined = row_cells.join(names, "file_id").join(
        landed.select("file_id", "source_name"), "file_id", "left")
    cells_map = F.map_from_arrays(
        F.transform(F.col("_cols"), lambda c: c["column_name"]),
        F.transform(F.col("_cols"), lambda c: F.try_element_at(F.col("_vals"), c["col_no"])))
    return joined.select("file_id", "source_name", "row_no", cells_map.alias("cells"))


def _column_stats(landed: DataFrame, cells: DataFrame) -> DataFrame:
    """Per (source, file, column name): counts of non-NULL data cells by kind.

    Cells are counted per (file, column) first, then named: a tall column
    becomes one row before any join.
    """
    data = first_sheet(cells).where(F.col("row_no") > F.lit(HEADER_ROW)) \
        .where(~is_missing(F.col("cell_kind"), F.col("cell_text")))
    kind, text = F.col("cell_kind"), F.col("cell_text")
    is_num = kind == F.lit("n")
    is_datecell = is_num & F.col("is_date")
    is_int = is_num & text.rlike("^[+-]?[0-9]+$") & text.try_cast("long").isNotNull()
    per_col = data.groupBy("file_id", "col_no").agg(
        F.count(F.lit(1)).alias("cells"),
        F.sum((kind == F.lit("b")).cast("long")).alias("bools"),
        F.sum(is_datecell.cast("long")).alias("dates"),
        F.sum(is_int.cast("long")).alias("ints"),
        F.sum(is_num.cast("long")).alias("nums"))
    return per_col.join(header_names(cells), ["file_id", "col_no"]) \
        .join(landed.select("file_id", "source_name"), "file_id", "left")


def infer_column_types(landed: DataFrame, cells: DataFrame) -> DataFrame:
    """One Spark type per (source, column), widening to string on conflict."""
    stats = _column_stats(landed, cells).groupBy("source_name", "column_name").agg(
        *[F.sum(c).alias(c) for c in ("cells", "bools", "dates", "ints", "nums")])
    n = F.col("cells")
    spark_type = (F.when(n == 0, F.lit("string"))
                  .when(F.col("bools") == n, F.lit("boolean"))
                  .when(F.col("dates") == n, F.lit("timestamp"))
                  .when(F.col("ints") == n, F.lit("bigint"))
                  .when(F.col("nums") == n, F.lit("double"))
                  .otherwise(F.lit("string")))
    all_columns = header_names(cells).join(landed.select("file_id", "source_name"), "file_id", "left") \
        .select("source_name", "column_name").distinct()
    return all_columns.join(stats, ["source_name", "column_name"], "left").select(
        "source_name", "column_name",
        F.coalesce(spark_type, F.lit("string")).alias("spark_type"),
        F.coalesce(n, F.lit(0)).cast("long").alias("non_null_cells"))


def schema_drift_columns(landed: DataFrame, cells: DataFrame) -> DataFrame:
    """Columns whose cell class differs between files of one source."""
    s = _column_stats(landed, cells)
    n = F.col("cells")
    cls = (F.when(F.col("dates") == n, F.lit("date"))
           .when(F.col("nums") == n, F.lit("number"))
           .when(F.col("bools") == n, F.lit("boolean"))
           .otherwise(F.lit("text")))
    per_file = s.where(n > 0).select("source_name", "column_name", "file_id", cls.alias("cls"))
    return per_file.groupBy("source_name", "column_name").agg(
        F.array_sort(F.collect_set("cls")).alias("classes"),
        F.count_distinct("file_id").alias("files")).where(F.size("classes") >= 2)


def expected_headers(spark) -> DataFrame:
    """The expected header names of each source workbook (three rows)."""
    rows = [(src, cols) for src, cols in schemas.SOURCE_COLUMNS.items()]
    return spark.createDataFrame(rows, "source_name string, expected array<string>")


def header_mismatch_files(landed: DataFrame, cells: DataFrame) -> DataFrame:
    """Readable files whose header differs from their source's columns."""
    heads = first_sheet(cells).where(F.col("row_no") == F.lit(HEADER_ROW)) \
        .where(F.col("cell_text").isNotNull()) \
        .groupBy("file_id", "cell_text").agg(F.count(F.lit(1)).alias("_n"))
    per_file = heads.groupBy("file_id").agg(
        F.collect_list("cell_text").alias("present"),
        F.collect_list(F.when(F.col("_n") > 1, F.col("cell_text"))).alias("repeated"))
    readable = readable_file_ids(cells).join(landed.select("file_id", "source_name"), "file_id")
    exp = F.broadcast(expected_headers(landed.sparkSession))
    joined = readable.join(per_file, "file_id", "left").join(exp, "source_name", "left")
    present = F.coalesce(F.col("present"), F.array().cast("array<string>"))
    expected = F.coalesce(F.col("expected"), F.array().cast("array<string>"))
    out = joined.select(
        "file_id", "source_name",
        F.array_sort(F.array_distinct(F.array_except(expected, present))).alias("missing"),
        F.array_sort(F.array_distinct(F.array_except(present, expected))).alias("unexpected"),
        F.array_sort(F.coalesce(F.col("repeated"), F.array().cast("array<string>"))).alias("repeated"))
    return out.where((F.size("missing") > 0) | (F.size("unexpected") > 0) | (F.size("repeated") > 0))
