"""Load roll-up job: block-group load curves to places, utilities or states.

Run as::

    python -m loadatlas.plans.load_rollup \\
        --inputs_path IN --outputs_path OUT \\
        --cross_table_path XWALK.parquet --aggregation_col place_name

It reads ``IN/block_group_load_curves/evolved_*/*.parquet`` (files directly
inside evolved run folders only), joins them to the crosswalk on block group
and charger type, sums weighted hourly load and ports per target, charge
category, scenario and year, orders the rows by those keys (nulls last) and
writes ``OUT/full_results.parquet``, replacing earlier output. Its hours are
named ``0`` to ``23``.

The ``*_by_*`` functions run the same plan on the delivered tables of a
tables folder (``load_curves`` with its ``source_file`` column, and the place
or utility crosswalk).
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from loadatlas.operators.apportion import crosswalk_join, rollup, weighted_rollup
from loadatlas.operators.joins import sized_broadcast
from loadatlas.schema import CROSSWALK_REQUIRED, HOURS, NUMBERED_HOURS
from loadatlas.sources.load_curves import read_evolved_load, scan_load_curve_folders
from loadatlas.sources.tables import read_table, require_columns

JOINED_VIEW = "joined_table"


def parse_target(aggregation_col: str) -> list[str]:
    """Target columns from the job parameter; a comma-separated list is allowed."""
    cols = [c.strip() for c in aggregation_col.split(",") if c.strip()]
    if not cols:
        raise ValueError("aggregation_col names no column")
    return cols


def run_load_rollup(spark: SparkSession, inputs_path: str, outputs_path: str,
                    cross_table_path: str, aggregation_col: str,
                    decimal_ports: bool = False, view: str = JOINED_VIEW) -> DataFrame:
    """The roll-up job over a load-curve folder layout; returns the written result.

    Every load file must have the required columns. The joined load and
    crosswalk rows are registered as ``view``; the result names its hours
    ``0`` to ``23``, as delivered files do.
    """
    target = parse_target(aggregation_col)
    load = scan_load_curve_folders(spark, f"{inputs_path.rstrip('/')}/block_group_load_curves")
    crosswalk = require_columns(spark.read.parquet(cross_table_path), CROSSWALK_REQUIRED + target, "crosswalk")
    joined = crosswalk_join(load, sized_broadcast(crosswalk))
    joined.createOrReplaceTempView(view)
    result = weighted_rollup(joined, target, decimal_ports=decimal_ports)
    out = f"{outputs_path.rstrip('/')}/full_results.parquet"
    result.withColumnsRenamed(dict(zip(HOURS, NUMBERED_HOURS))).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _table_rollup(spark: SparkSession, tables_dir: str, crosswalk: str, target,
                  decimal_ports: bool = False) -> DataFrame:
    load = read_evolved_load(spark, tables_dir)
    xw = read_table(spark, tables_dir, crosswalk)
    return rollup(load, xw, target, decimal_ports=decimal_ports)


def load_rollup_by_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly load and ports per place name, charge category, scenario and year.

    Same-named places of different states merge, because the place state is
    not a key.
    """
    return _table_rollup(spark, tables_dir, "place_crosswalk", "place_name")


def load_rollup_by_utility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly load and ports per utility name (exact spelling), category, scenario and year."""
    return _table_rollup(spark, tables_dir, "utility_crosswalk", "utility_name")


def load_rollup_by_place_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place roll-up keyed by place name and state, so homonyms stay apart."""
    return _table_rollup(spark, tables_dir, "place_crosswalk", ["place_name", "place_state"])


def load_rollup_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll-up to the place crosswalk's state column, over all its rows."""
    return _table_rollup(spark, tables_dir, "place_crosswalk", "place_state")


def load_rollup_decimal_ports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place roll-up whose port totals are summed exactly, independent of row order."""
    return _table_rollup(spark, tables_dir, "place_crosswalk", "place_name", decimal_ports=True)


def _joined(spark: SparkSession, tables_dir: str, crosswalk: str, view: str) -> DataFrame:
    load = read_evolved_load(spark, tables_dir)
    joined = crosswalk_join(load, read_table(spark, tables_dir, crosswalk))
    joined.createOrReplaceTempView(view)
    return joined


def crosswalk_join_place(spark: SparkSession, tables_dir: str, view: str = JOINED_VIEW) -> DataFrame:
    """Every pair of an evolved load row and a place crosswalk row; registered as ``view``."""
    return _joined(spark, tables_dir, "place_crosswalk", view)


def crosswalk_join_utility(spark: SparkSession, tables_dir: str, view: str = JOINED_VIEW) -> DataFrame:
    """Every pair of an evolved load row and a utility crosswalk row; registered as ``view``."""
    return _joined(spark, tables_dir, "utility_crosswalk", view)


def main(argv: list[str] | None = None) -> None:
    from loadatlas.session import build_session

    parser = argparse.ArgumentParser(description="Roll block-group load curves up to a target.")
    parser.add_argument("--inputs_path", required=True, help="folder holding block_group_load_curves/")
    parser.add_argument("--outputs_path", required=True, help="folder for full_results.parquet")
    parser.add_argument("--cross_table_path", required=True, help="crosswalk Parquet path")
    parser.add_argument("--aggregation_col", required=True,
                        help="target column(s): place_name, utility_name, or a comma list")
    parser.add_argument("--decimal_ports", action="store_true",
                        help="sum port totals in exact decimals")
    parser.add_argument("--view", default=JOINED_VIEW, help="name of the joined table")
    args = parser.parse_args(argv)
    spark = build_session("load_rollup")
    run_load_rollup(spark, args.inputs_path, args.outputs_path, args.cross_table_path,
                    args.aggregation_col, decimal_ports=args.decimal_ports, view=args.view)



def _rollup_sql(target: list[str], crosswalk: str, decimal_ports: bool = False) -> str:
    hours = ", ".join(f"sum(x.weight * l.h{h:02d}) AS h{h:02d}" for h in range(24))
    if decimal_ports:
        ports = ("ceil(sum(CAST(l.ports AS DECIMAL(19,0)) * CAST(x.weight AS DECIMAL(16,12))))"
                 "::DOUBLE AS ports")
    else:
        ports = "ceil(sum(l.ports * x.weight))::DOUBLE AS ports"
    keys = ", ".join(f"x.{t}" for t in target)
    order = ", ".join(f"{i + 1} NULLS LAST" for i in range(len(target) + 3))
    return (
        f"SELECT {keys}, l.charge_category, l.scenario, l.year, {hours}, {ports} "
        f"FROM load_curves l JOIN {crosswalk} x "
        f"ON l.geoid = x.destination_bgrp AND l.charge_category = x.charger_type "
        f"WHERE regexp_matches(l.source_file, '^evolved_[^/]*/[^/]*\\.parquet$') "
        f"GROUP BY ALL ORDER BY {order}"
    )


# Reference SQL (DuckDB, tables registered as views under their names) for the roll-ups.
PLACE_ROLLUP_SQL = _rollup_sql(["place_name"], "place_crosswalk")
UTILITY_ROLLUP_SQL = _rollup_sql(["utility_name"], "utility_crosswalk")
PLACE_STATE_ROLLUP_SQL = _rollup_sql(["place_name", "place_state"], "place_crosswalk")
STATE_ROLLUP_SQL = _rollup_sql(["place_state"], "place_crosswalk")
DECIMAL_PORTS_ROLLUP_SQL = _rollup_sql(["place_name"], "place_crosswalk", decimal_ports=True)
PLACE_PAIRS_SQL = (
    "SELECT l.*, x.* FROM load_curves l JOIN place_crosswalk x "
    "ON l.geoid = x.destination_bgrp AND l.charge_category = x.charger_type "
    "WHERE regexp_matches(l.source_file, '^evolved_[^/]*/[^/]*\\.parquet$')"
)
UTILITY_PAIRS_SQL = PLACE_PAIRS_SQL.replace("place_crosswalk", "utility_crosswalk")


if __name__ == "__main__":
    main()
