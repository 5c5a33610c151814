"""Aggregates that Spark has only for well-behaved input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def correlation(x: str, y: str) -> Column:
    """Pearson correlation of two columns, null when either has a single value.

    ``corr`` divides by zero there, which fails the job in ANSI mode."""
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
