"""Dashboard views of the analysis table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..sources.tables import RecallSources
from .analysis import (KEYS, project_company, project_inspection, project_notice,
                       required_fields_present, risk_analysis)
from .skew import SkewConfig, fanout_join

PRODUCT_COLUMNS = ["product_name", "product_type", "country"]


def product_view(src: RecallSources, cfg: SkewConfig | None = None) -> DataFrame:
    """Name, type and country of every analysis row (repeats kept)."""
    return risk_analysis(src, cfg).select(*PRODUCT_COLUMNS)


def preview_products(src: RecallSources, n: int = 100,
                     cfg: SkewConfig | None = None) -> DataFrame:
    """``min(n, analysis rows)`` analysis rows, the same on every call.

    The first ``n`` kept notice rows in a total order yield at least ``n``
    analysis rows (each notice yields one or more), so only their keys are
    joined; the bounded key list is broadcast to filter the other inputs.
    """
    notices = project_notice(required_fields_present(src.notice))
    order = [F.col(c).asc_nulls_first() for c in notices.columns]
    first = notices.orderBy(*order).limit(n)
    keys = first.select(*KEYS).distinct()
    insp = project_inspection(src.inspection, KEYS).join(F.broadcast(keys), KEYS, "left_semi")
    comp = project_company(src.company, KEYS).join(F.broadcast(keys), KEYS, "left_semi")
    rows = fanout_join(first, insp, comp, KEYS, cfg or SkewConfig()) \
        .select(*schemas.ANALYSIS_COLUMNS)
    return rows.orderBy(*[F.col(c).asc_nulls_first() for c in schemas.ANALYSIS_COLUMNS]).limit(n)


def dashboard_products(src: RecallSources, n: int = 100,
                       cfg: SkewConfig | None = None) -> DataFrame:
    """Product panel: name, type and country of up to ``n`` analysis rows."""
    return preview_products(src, n, cfg).select(*PRODUCT_COLUMNS)
