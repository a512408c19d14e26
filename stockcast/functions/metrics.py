"""Aggregate expressions for forecast errors and a few safe statistics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockcast.functions.text import col_


def error(pred: str | Column, actual: str | Column) -> Column:
    """Signed error, NULL when either side is NULL (the pair is dropped)."""
    return col_(pred) - col_(actual)


def mae(pred: str | Column, actual: str | Column) -> Column:
    return F.avg(F.abs(error(pred, actual)))


def rmse(pred: str | Column, actual: str | Column) -> Column:
    e = error(pred, actual)
    return F.sqrt(F.avg(e * e))


def mape(pred: str | Column, actual: str | Column) -> Column:
    """100 x mean |error / actual| over pairs with a non-zero actual.

    NULL when there is no such pair."""
    a = col_(actual)
    e = error(pred, actual)
    return F.lit(100.0) * F.avg(F.when(a != 0, F.abs(F.try_divide(e, a))))


def pairs(pred: str | Column, actual: str | Column) -> Column:
    """Number of pairs with both values present."""
    return F.count(error(pred, actual))


def error_metrics(pred: str = "prediction", actual: str = "actual", digits: int | None = None) -> list[Column]:
    """The standard (mae, rmse, mape) triple, optionally rounded half-to-even
    to ``digits`` decimals."""
    cols = [("mae", mae(pred, actual)), ("rmse", rmse(pred, actual)), ("mape", mape(pred, actual))]
    return [(F.bround(c, digits) if digits is not None else c).alias(name) for name, c in cols]


def is_finite(c: str | Column) -> Column:
    """True for a number that is neither NaN nor infinite; NULL stays NULL."""
    x = col_(c)
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def pearson(a: str | Column, b: str | Column) -> Column:
    """Pearson correlation over rows where both are present.

    NULL when fewer than two such rows or either side is constant on them
    (where ``corr`` would divide by zero).
    """
    x, y = col_(a).cast("double"), col_(b).cast("double")
    sxy = F.regr_sxy(y, x)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    denom = F.sqrt(sxx * syy)
    return F.when((F.regr_count(y, x) >= 2) & (sxx > 0) & (syy > 0), sxy / denom)
