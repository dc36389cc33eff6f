"""Aggregate expressions shared by the marts and audits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation over rows where both are non-null.

    NULL, never an error, with fewer than two rows or zero variance: the
    built-in ``corr`` raises a division by zero under ANSI mode in that case.
    """
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    xd, yd = xc.cast("double"), yc.cast("double")
    return F.try_divide(F.regr_sxy(yd, xd), F.sqrt(F.regr_sxx(yd, xd) * F.regr_syy(yd, xd)))


def sales_measures(revenue: str = "sale_total_price", units: str = "sale_quantity") -> dict[str, Column]:
    """Revenue, units, row count and average sale: the standard mart measures."""
    return {
        "revenue": F.sum(revenue),
        "units": F.sum(units).cast("bigint"),
        "rows": F.count(F.lit(1)),
        "avg_sale": F.avg(revenue),
        "max_sale": F.max(revenue),
    }
