"""Incremental place roll-up: merge newly delivered load files into stored results.

Each run takes the evolved load files not merged yet, computes their
weighted sums per roll-up group and adds them to the stored running totals. The
roll-up is a sum over pairs, so running totals (hour sums and the port
sum before rounding up) are all a run needs; old load rows are never
re-read.

State lives under ``state_dir``. Each run writes one new version there, which
holds the running totals per group (null-aware sums, so that an all-null hour
stays null) and the list of merged files; the roll-up is read from the totals.
A version counts once its row is appended (``operators.snapshots``). A run that
stops at any point before that changes nothing, and the next run redoes it:
every file is merged exactly once.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadatlas.operators.apportion import ceiling_as_double, crosswalk_join
from loadatlas.operators.joins import sized_broadcast
from loadatlas.operators.snapshots import current_version, make_current
from loadatlas.schema import HOURS
from loadatlas.session import scratch_path
from loadatlas.sources.load_curves import read_evolved_load
from loadatlas.sources.tables import read_table

KEYS = ["place_name", "charge_category", "scenario", "year"]
TOTALS, FILES = "totals", "files"


def last_commit(spark: SparkSession, state_dir: str) -> int:
    """Number of the last committed run (0 before the first)."""
    return current_version(spark, state_dir.rstrip("/"))[0]


def _null_add(a, b):
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)


def pair_sums(load: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Weighted hour sums and the raw port sum per group for the given load rows."""
    xw = sized_broadcast(crosswalk.select("destination_bgrp", "charger_type", "weight",
                                          "place_name"))
    cols = ["geoid", "charge_category", "scenario", "year", "ports"] + HOURS
    pairs = crosswalk_join(load.select(*cols), xw)
    w = F.col("weight")
    return pairs.groupBy(*KEYS).agg(*[F.sum(w * F.col(h)).alias(h) for h in HOURS],
                                    F.sum(F.col("ports") * w).alias("port_sum"))


def merge_new_files(spark: SparkSession, load: DataFrame, crosswalk: DataFrame, state_dir: str,
                    as_of: dt.datetime | None = None) -> int:
    """Merge evolved files not merged yet (delivered by ``as_of``); return the run number.

    ``load`` has the ``source_file`` and ``file_modified_at`` columns of the
    delivered files. A run with no new file commits nothing.
    """
    state_dir = state_dir.rstrip("/")
    done, folder = current_version(spark, state_dir)
    files = load.select("source_file", "file_modified_at").distinct()
    if as_of is not None:
        files = files.where(F.col("file_modified_at") <= F.lit(as_of))
    if folder is not None:
        merged = spark.read.parquet(f"{state_dir}/{folder}/{FILES}")
        files = files.join(merged.select("source_file"), "source_file", "left_anti")
    files = files.persist()
    if files.limit(1).count() == 0:
        files.unpersist()
        return done
    new_rows = load.join(sized_broadcast(files.select("source_file")), "source_file", "left_semi")
    totals = pair_sums(new_rows, crosswalk)
    if folder is not None:
        old = spark.read.parquet(f"{state_dir}/{folder}/{TOTALS}")
        both = old.alias("o").join(totals.alias("d"), [
            F.col(f"o.{k}").eqNullSafe(F.col(f"d.{k}")) for k in KEYS], "full")
        totals = both.select(
            *[F.coalesce(F.col(f"o.{k}"), F.col(f"d.{k}")).alias(k) for k in KEYS],
            *[_null_add(F.col(f"o.{c}"), F.col(f"d.{c}")).alias(c) for c in HOURS + ["port_sum"]])
        files_now = merged.unionByName(files)
    else:
        files_now = files
    new = f"run-{uuid.uuid4().hex}"  # no two attempts share a folder
    totals.write.parquet(f"{state_dir}/{new}/{TOTALS}")
    files_now.write.parquet(f"{state_dir}/{new}/{FILES}")
    files.unpersist()
    return make_current(spark, state_dir, new)


def stored_rollup(spark: SparkSession, state_dir: str) -> DataFrame:
    """The roll-up as of the last committed run."""
    state_dir = state_dir.rstrip("/")
    totals = spark.read.parquet(f"{state_dir}/{current_version(spark, state_dir)[1]}/{TOTALS}")
    return totals.select(*KEYS, *HOURS, ceiling_as_double(F.col("port_sum")).alias("ports"))


def incremental_place_rollup(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                             deliveries: list[dt.datetime | None] | None = None) -> DataFrame:
    """Build the place roll-up run after run, as files arrive, and return the stored table.

    ``deliveries`` lists the ``as_of`` time of each run (None: everything
    delivered). By default the files delivered before June 2026 are merged
    first, then the rest.
    """
    state_dir = state_dir or scratch_path(spark, "incremental-place-rollup")
    load = read_evolved_load(spark, tables_dir)
    xw = read_table(spark, tables_dir, "place_crosswalk")
    if deliveries is None:
        deliveries = [dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc), None]
    for as_of in deliveries:
        merge_new_files(spark, load, xw, state_dir, as_of)
    return stored_rollup(spark, state_dir)
