"""Reports over rolled-up daily load profiles.

Every operator takes a roll-up (one row per target, charge category,
scenario and year with 24 hour columns) and derives energy, peaks, shares or
comparisons from it. The roll-up is small next to the load it came from, so
the windows and pivots here shuffle little.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadatlas.functions.hours import daily_energy, load_factor, peak_hour, peak_load
from loadatlas.schema import HOURS


def with_daily_energy(rollup: DataFrame, name: str = "daily_kwh") -> DataFrame:
    """Add the sum of the 24 hours (nulls skipped, null if all null)."""
    return rollup.withColumn(name, daily_energy())


def hourly_long(rollup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per roll-up row and hour: the keys, ``hour`` (0-23) and ``load_kw``."""
    long = rollup.unpivot(list(keys), HOURS, "hour_column", "load_kw")
    return long.select(*keys, F.substring("hour_column", 2, 2).cast("int").alias("hour"),
                       F.col("load_kw").cast("double").alias("load_kw"))


def peak_profile(rollup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Daily energy, peak load, its first hour and the load factor per row."""
    daily = daily_energy()
    peak = peak_load()
    return rollup.select(*keys, daily.alias("daily_kwh"), peak.alias("peak_kw"),
                         peak_hour(peak).alias("peak_hour"),
                         load_factor(daily, peak).alias("load_factor"))


def coincident_hours(rollup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum each hour over the rows sharing ``keys`` (charge categories add up).

    An hour with no non-null value stays null. Null keys group together.
    """
    return rollup.groupBy(*keys).agg(*[F.sum(h).alias(h) for h in HOURS])


def coincident_peak(rollup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Coincident daily energy, peak load and peak hour across charge categories."""
    hours = coincident_hours(rollup, keys)
    peak = peak_load()
    return hours.select(*keys, daily_energy().alias("daily_kwh"), peak.alias("peak_kw"),
                        peak_hour(peak).alias("peak_hour"))


def top_by_peak(peaks: DataFrame, group: Sequence[str], item: str, n: int = 10) -> DataFrame:
    """The ``n`` items with the highest ``peak_kw`` in each group, ranked 1..n.

    Ties go to the smaller item name, null names last. Items without a peak
    are left out. Spark applies the rank limit before the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(F.col("peak_kw").desc(), F.col(item).asc_nulls_last())
    ranked = peaks.where(F.col("peak_kw").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n).select(*group, F.col("rank").cast("int"), item,
                                                  "peak_kw")


def scenario_comparison(rollup: DataFrame, keys: Sequence[str],
                        scenarios: Sequence[str] = ("base", "high", "low")) -> DataFrame:
    """Daily energy of named scenarios side by side, with the high-minus-base gap."""
    daily = with_daily_energy(rollup).where(F.col("scenario").isin(*scenarios))
    wide = daily.groupBy(*keys).pivot("scenario", list(scenarios)).agg(F.max("daily_kwh"))
    out = wide.select(*keys, *[F.col(s).alias(f"{s}_kwh") for s in scenarios])
    if "high" in scenarios and "base" in scenarios:
        out = out.withColumn("high_minus_base", F.col("high_kwh") - F.col("base_kwh"))
    return out


def year_over_year(rollup: DataFrame, series: Sequence[str]) -> DataFrame:
    """Growth of daily energy against the previous modelled year of the same series."""
    daily = with_daily_energy(rollup)
    w = Window.partitionBy(*series).orderBy(F.col("year").asc_nulls_last())
    prev_year = F.lag("year").over(w)
    prev_kwh = F.lag("daily_kwh").over(w)
    out = daily.select(*series, "year", "daily_kwh",
                       F.when(F.col("year").isNotNull(), prev_year).alias("prev_year"),
                       F.when(F.col("year").isNotNull(), prev_kwh).alias("prev_kwh"))
    growth = F.when(F.col("prev_kwh") > 0, F.col("daily_kwh") / F.col("prev_kwh") - 1)
    return out.select(*series, "year", "daily_kwh", "prev_year", growth.alias("growth"))


def category_shares(rollup: DataFrame, group: Sequence[str]) -> DataFrame:
    """Each charge category's share of its group's daily energy."""
    daily = with_daily_energy(rollup)
    total = F.sum("daily_kwh").over(Window.partitionBy(*group))
    share = F.when((total.isNotNull()) & (total != 0), F.col("daily_kwh") / total)
    return daily.select(*group, "charge_category", "daily_kwh", share.alias("share"))


def sensitivity_spread(rollup: DataFrame, keys: Sequence[str], prefix: str = "sens_",
                       base: str = "base") -> DataFrame:
    """Spread of daily energy over sensitivity runs, next to the base scenario.

    One pass: conditional aggregates over the sensitivity and base rows of
    each group, kept where at least one sensitivity run exists.
    """
    daily = with_daily_energy(rollup)
    is_sens = F.col("scenario").startswith(prefix)
    rows = daily.where(is_sens | (F.col("scenario") == base))
    sens_kwh = F.when(is_sens, F.col("daily_kwh"))
    out = rows.groupBy(*keys).agg(
        F.count(F.when(is_sens, 1)).alias("runs"),
        F.count(sens_kwh).alias("runs_with_energy"),
        F.min(sens_kwh).alias("min_kwh"),
        F.max(sens_kwh).alias("max_kwh"),
        F.avg(sens_kwh).alias("mean_kwh"),
        F.stddev_samp(sens_kwh).alias("std_kwh"),
        F.max(F.when(F.col("scenario") == base, F.col("daily_kwh"))).alias("base_kwh"),
    )
    return out.where(F.col("runs") > 0)
