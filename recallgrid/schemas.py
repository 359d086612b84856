"""Table schemas and the column mapping from source fields to analysis fields."""

from __future__ import annotations

from pyspark.sql import types as T

KEYS = ["doc_no", "doc_cycl"]

NOTICE = T.StructType([
    T.StructField("doc_no", T.StringType()),
    T.StructField("doc_cycl", T.LongType()),
    T.StructField("prdct_nm", T.StringType()),
    T.StructField("prdct_type_nm", T.StringType()),
    T.StructField("plor_nm", T.StringType()),
    T.StructField("mnftr_ymd", T.StringType()),
    T.StructField("rtl_term_cn", T.StringType()),
    T.StructField("safe_cert_no", T.StringType()),
    T.StructField("prdct_prmsn_no", T.StringType()),
    T.StructField("rtrvl_rsn_nm", T.StringType()),
    T.StructField("rtrvl_rsn_cd", T.StringType()),
    T.StructField("rpt_ymd", T.StringType()),
    T.StructField("ntfctn_dt", T.StringType()),
    T.StructField("cmd_bgng_dd_cn", T.StringType()),
])

INSPECTION = T.StructType([
    T.StructField("doc_no", T.StringType()),
    T.StructField("doc_cycl", T.LongType()),
    T.StructField("icpt_insp_artcl_cn", T.StringType()),
    T.StructField("icpt_insp_spcfct_cn", T.StringType()),
    T.StructField("icpt_insp_rslt_cn", T.StringType()),
])

COMPANY = T.StructType([
    T.StructField("doc_no", T.StringType()),
    T.StructField("doc_cycl", T.LongType()),
    T.StructField("bzenty_type_nm", T.StringType()),
    T.StructField("bzenty_nm", T.StringType()),
    T.StructField("bzenty_brno", T.StringType()),
    T.StructField("bzenty_addr", T.StringType()),
])

RUN_HISTORY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("process_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

TRAINING_EXAMPLE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("input_data", T.StringType()),
    T.StructField("output_text", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

LANDED_FILE = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("source_name", T.StringType()),
    T.StructField("uri", T.StringType()),
    T.StructField("snapshot_at", T.TimestampNTZType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("byte_size", T.LongType()),
    T.StructField("content_sha256", T.StringType()),
])

SHEET_CELL = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("sheet_no", T.IntegerType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("col_no", T.IntegerType()),
    T.StructField("cell_kind", T.StringType()),
    T.StructField("is_date", T.BooleanType()),
    T.StructField("cell_text", T.StringType()),
])

WORKBOOK_FETCH = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("cycle_id", T.LongType()),
    T.StructField("source_name", T.StringType()),
    T.StructField("uri", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("content", T.BinaryType()),
])

SCHEMAS = {
    "notice": NOTICE,
    "inspection": INSPECTION,
    "company": COMPANY,
    "run_history": RUN_HISTORY,
    "training_example": TRAINING_EXAMPLE,
    "landed_file": LANDED_FILE,
    "sheet_cell": SHEET_CELL,
    "workbook_fetch": WORKBOOK_FETCH,
}

# Source column -> analysis column, in the analysis table's column order.
NOTICE_TO_ANALYSIS = [
    ("doc_no", "doc_no"),
    ("doc_cycl", "doc_cycl"),
    ("prdct_nm", "product_name"),
    ("prdct_type_nm", "product_type"),
    ("plor_nm", "country"),
    ("mnftr_ymd", "manufactured_on"),
    ("rtl_term_cn", "shelf_life"),
    ("safe_cert_no", "safety_cert_no"),
    ("prdct_prmsn_no", "permit_no"),
    ("rtrvl_rsn_nm", "recall_action"),
    ("rtrvl_rsn_cd", "recall_code"),
    ("rpt_ymd", "reported_on"),
    ("ntfctn_dt", "notified_on"),
    ("cmd_bgng_dd_cn", "recall_started_on"),
]
INSPECTION_TO_ANALYSIS = [
    ("icpt_insp_artcl_cn", "inspection_item"),
    ("icpt_insp_spcfct_cn", "inspection_spec"),
    ("icpt_insp_rslt_cn", "inspection_result"),
]
COMPANY_TO_ANALYSIS = [
    ("bzenty_type_nm", "company_type"),
    ("bzenty_nm", "company_name"),
    ("bzenty_brno", "company_reg_no"),
    ("bzenty_addr", "company_address"),
]

ANALYSIS_COLUMNS = ([b for _, b in NOTICE_TO_ANALYSIS]
                    + [b for _, b in INSPECTION_TO_ANALYSIS]
                    + [b for _, b in COMPANY_TO_ANALYSIS]
                    + ["is_hazard", "risk_grade"])

RISK_ANALYSIS = T.StructType(
    [T.StructField(c, T.LongType() if c == "doc_cycl" else T.StringType())
     for c in ANALYSIS_COLUMNS[:-2]]
    + [T.StructField("is_hazard", T.IntegerType()),
       T.StructField("risk_grade", T.StringType())])

# The ten analysis fields whose distinct combinations feed training examples.
CANDIDATE_COLUMNS = [
    "product_name", "country", "inspection_item", "inspection_result",
    "recall_action", "risk_grade", "product_type", "manufactured_on",
    "shelf_life", "company_type",
]

# Expected header of each source workbook, by workbook name.
SOURCE_COLUMNS = {
    "위해상품": [f.name for f in NOTICE.fields],
    "위해상품부적합검사": [f.name for f in INSPECTION.fields],
    "위해상품업체": [f.name for f in COMPANY.fields],
}
# Workbook name -> staging table name.
SOURCE_TABLES = {
    "위해상품": "notice",
    "위해상품부적합검사": "inspection",
    "위해상품업체": "company",
}
