"""Right-closed bucketing into labels.

``Bucketizer`` is left-closed, so labels are built from a ``when`` chain where
each bin is ``(lower, upper]``. A NULL input, or a value outside every bin,
gets a NULL label.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockcast.functions.text import col_

INF = float("inf")


def right_closed(value: str | Column, bins: list[tuple[float, float, str]]) -> Column:
    """Label ``value`` with the first bin ``(lo, hi]`` that holds it."""
    v = col_(value)
    out = None
    for lo, hi, label in bins:
        cond = F.lit(True)
        if lo != -INF:
            cond = cond & (v > F.lit(lo))
        if hi != INF:
            cond = cond & (v <= F.lit(hi))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.when(v.isNull(), F.lit(None).cast("string")).otherwise(out)


# Segment definitions: (lower, upper, label) with the lower bound excluded.
INSTALLMENT_BINS = [(0, 6, "low_installments"), (6, INF, "high_installments")]
FREIGHT_BINS = [(-INF, 0.10, "low_freight"), (0.10, 0.60, "normal_freight"), (0.60, INF, "high_freight")]
DELIVERY_BINS = [(-INF, 7, "fast_delivery"), (7, INF, "slow_delivery")]
WEIGHT_BINS = [(0, 1000, "light_product"), (1000, 5000, "medium_product"), (5000, INF, "heavy_product")]
PRICE_BINS = [(0, 100, "low_ticket"), (100, 500, "mid_ticket"), (500, INF, "high_ticket")]
