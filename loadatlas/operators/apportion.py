"""Apportioning block-group load to places, utilities or states.

A crosswalk row says that ``weight`` of a block group's load of one charger
type falls in a target (place, utility ...). The roll-up joins every load row
to every crosswalk row with the same block group and charger type, and sums
``weight x value`` per target, charge category, scenario and year. Weights
are used as stored: not normalised, repeated crosswalk rows count twice, and
load without a crosswalk row drops out.

Plan shape: the crosswalk is far smaller than the load, so it is broadcast
when its counted size is under a limit (``operators.joins``) and the load
is never shuffled; past the limit the join falls back to a sort-merge join
whose hot block groups adaptive execution splits. The aggregate runs
map-side before the only shuffle, which moves one partial row per group
and task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadatlas.operators.joins import sized_broadcast
from loadatlas.schema import CROSSWALK_REQUIRED, HOURS, LOAD_REQUIRED, ROLLUP_KEYS
from loadatlas.sources.tables import require_columns

LOAD_ALIAS = "load"
CROSSWALK_ALIAS = "crosswalk"


def crosswalk_join(load: DataFrame, crosswalk: DataFrame, load_key: str = "geoid",
                   crosswalk_key: str = "destination_bgrp") -> DataFrame:
    """Inner join of load rows and crosswalk rows on block group and charger type.

    Keys compare exactly (case and spaces count); nulls never match. Output
    holds every load column, then every crosswalk column; a crosswalk column
    whose name repeats a load column gets the suffix ``_1``.
    """
    require_columns(load, [load_key, "charge_category"], "load curves")
    require_columns(crosswalk, [crosswalk_key, "charger_type"], "crosswalk")
    taken = set(load.columns)
    renamed = []
    for c in crosswalk.columns:
        name, n = c, 0
        while name in taken:
            n += 1
            name = f"{c}_{n}"
        taken.add(name)
        renamed.append((c, name))
    l = load.alias(LOAD_ALIAS)
    x = crosswalk.alias(CROSSWALK_ALIAS)
    cond = (F.col(f"{LOAD_ALIAS}.{load_key}") == F.col(f"{CROSSWALK_ALIAS}.{crosswalk_key}")) & \
           (F.col(f"{LOAD_ALIAS}.charge_category") == F.col(f"{CROSSWALK_ALIAS}.charger_type"))
    cols = [F.col(f"{LOAD_ALIAS}.`{c}`").alias(c) for c in load.columns]
    cols += [F.col(f"{CROSSWALK_ALIAS}.`{c}`").alias(n) for c, n in renamed]
    return l.join(x, cond, "inner").select(*cols)


def ceiling_as_double(total: Column) -> Column:
    """Round a port total up to a whole number, keeping double type.

    Null stays null and a non-finite total passes through unchanged.
    """
    finite = ~F.isnan(total) & (F.abs(total) != F.lit(float("inf")))
    return F.when(total.isNull(), F.lit(None).cast("double")) \
        .when(finite, F.ceil(total).cast("double")) \
        .otherwise(total)


def exact_port_total(ports: Column, weight: Column) -> Column:
    """``ports x weight`` in exact decimal arithmetic, weight rounded to 12 places.

    Sums of these products do not depend on row order or partitioning.
    """
    return ports.try_cast("decimal(19,0)") * weight.try_cast("decimal(16,12)")


def weighted_rollup(joined: DataFrame, target: Sequence[str], hours: Sequence[str] = HOURS,
                    decimal_ports: bool = False, sort: bool = True) -> DataFrame:
    """Hourly load and ports per target, charge category, scenario and year.

    Each hour is ``sum(weight x hour)`` (nulls skipped, null if all null);
    ``ports`` is the ceiling of ``sum(ports x weight)`` as double, summed in
    exact decimals when ``decimal_ports`` is set. Null keys form their own
    group. With ``sort`` the rows are ordered by the keys, nulls last.
    """
    target = [target] if isinstance(target, str) else list(target)
    require_columns(joined, list(target) + ROLLUP_KEYS + ["ports", "weight"] + list(hours),
                    "joined load and crosswalk")
    weight = F.col("weight")
    aggs = [F.sum(weight * F.col(h)).alias(h) for h in hours]
    if decimal_ports:
        port_total = F.sum(exact_port_total(F.col("ports"), weight))
        aggs.append(F.ceil(port_total).cast("double").alias("ports"))
    else:
        aggs.append(ceiling_as_double(F.sum(F.col("ports") * weight)).alias("ports"))
    keys = list(target) + ROLLUP_KEYS
    out = joined.groupBy(*keys).agg(*aggs)
    if sort:
        out = out.orderBy(*[F.col(k).asc_nulls_last() for k in keys])
    return out


def rollup(load: DataFrame, crosswalk: DataFrame, target: Sequence[str] | str,
           hours: Sequence[str] = HOURS, decimal_ports: bool = False,
           sort: bool = True) -> DataFrame:
    """Join load rows to a crosswalk and roll them up to ``target``.

    Only the columns the roll-up needs are read from either side.
    """
    target = [target] if isinstance(target, str) else list(target)
    require_columns(load, LOAD_REQUIRED, "load curves")
    require_columns(crosswalk, CROSSWALK_REQUIRED + target, "crosswalk")
    load_cols = ["geoid", "charge_category", "scenario", "year", "ports"] + list(hours)
    xw = sized_broadcast(crosswalk.select("destination_bgrp", "charger_type", "weight", *target))
    joined = crosswalk_join(load.select(*load_cols), xw)
    return weighted_rollup(joined, target, hours, decimal_ports=decimal_ports, sort=sort)
