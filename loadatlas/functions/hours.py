"""Expressions over the 24 hour columns of a daily load profile.

All of them are plain column arithmetic, so they stay inside whole-stage
code generation. Missing hours are skipped; a result over 24 missing hours
is missing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadatlas.schema import HOURS


def daily_energy(hours: Sequence[str] = HOURS) -> Column:
    """Sum of the hour columns, nulls skipped, null when all are null (kWh)."""
    total = F.coalesce(F.col(hours[0]), F.lit(0.0))
    for h in hours[1:]:
        total = total + F.coalesce(F.col(h), F.lit(0.0))
    return F.when(F.coalesce(*[F.col(h) for h in hours]).isNull(), F.lit(None).cast("double")) \
        .otherwise(total)


def peak_load(hours: Sequence[str] = HOURS) -> Column:
    """Largest non-null hour value (kW)."""
    return F.greatest(*[F.col(h) for h in hours])


def peak_hour(peak: Column, hours: Sequence[str] = HOURS) -> Column:
    """Smallest hour index whose value equals ``peak``; null when ``peak`` is null."""
    return F.coalesce(*[F.when(F.col(h) == peak, F.lit(i)) for i, h in enumerate(hours)]) \
        .cast("int")


def load_factor(daily: Column, peak: Column) -> Column:
    """Daily energy over 24 hours at peak load; null unless the peak is above 0."""
    return F.when(peak > 0, daily / (F.lit(24.0) * peak))
