"""Reports over the roll-ups, checked against plain pandas over the same roll-up."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from oracle import same_rows

from loadatlas.plans import load_reports
from loadatlas.schema import HOURS

KEYS = ["place_name", "charge_category", "scenario", "year"]


@pytest.fixture(scope="module")
def place(spark, sf_dir):
    return load_reports.place_rollup(spark, sf_dir).toPandas()


def daily(df: pd.DataFrame) -> pd.Series:
    return df[HOURS].sum(axis=1, min_count=1)


def group(df, keys):
    return df.groupby(keys, dropna=False, sort=False)


def test_peak_hour(spark, sf_dir, place):
    got = load_reports.peak_hour_by_place(spark, sf_dir).toPandas()
    want = place[KEYS].copy()
    want["daily_kwh"] = daily(place)
    vals = place[HOURS].to_numpy(dtype=float)
    want["peak_kw"] = np.nanmax(np.where(np.isnan(vals), -np.inf, vals), axis=1)
    want.loc[np.isnan(vals).all(axis=1), "peak_kw"] = np.nan
    want["peak_hour"] = [int(np.nanargmax(np.where(np.isnan(v), -np.inf, v)))
                         if not np.isnan(v).all() else None for v in vals]
    want["load_factor"] = [d / (24 * p) if p and p > 0 else None
                           for d, p in zip(want["daily_kwh"], want["peak_kw"])]
    same_rows(got, want.astype(object))


def test_hourly_long(spark, sf_dir, place):
    got = load_reports.hourly_load_long(spark, sf_dir).toPandas()
    assert len(got) == 24 * len(place)
    long = place.melt(id_vars=KEYS, value_vars=HOURS, var_name="hour", value_name="load_kw")
    long["hour"] = long["hour"].str[1:].astype(int)
    same_rows(got, long[KEYS + ["hour", "load_kw"]])


def test_category_mix_and_growth(spark, sf_dir, place):
    mix = load_reports.category_mix_by_place(spark, sf_dir).toPandas()
    sums = mix.groupby(["place_name", "scenario", "year"], dropna=False)["share"].sum(min_count=1)
    assert all(math.isclose(v, 1.0, rel_tol=1e-9) for v in sums.dropna())
    got = load_reports.year_over_year_growth(spark, sf_dir).toPandas()
    d = place[KEYS].copy()
    d["daily_kwh"] = daily(place)
    series = ["place_name", "charge_category", "scenario"]
    d = d.sort_values("year", na_position="last")
    g = group(d, series)
    d["prev_year"] = g["year"].shift(1)
    d["prev_kwh"] = g["daily_kwh"].shift(1)
    d.loc[d["year"].isna(), ["prev_year", "prev_kwh"]] = np.nan
    d["growth"] = [c / p - 1 if p > 0 else None for c, p in zip(d["daily_kwh"], d["prev_kwh"])]
    same_rows(got, d[KEYS + ["daily_kwh", "prev_year", "growth"]].astype(object))


def test_coincident_peak_and_top_places(spark, sf_dir):
    places = load_reports.table_rollup(spark, sf_dir, "place_crosswalk",
                                       ["place_name", "place_state"]).toPandas()
    coin = group(places, ["place_name", "place_state", "scenario", "year"])[HOURS] \
        .sum(min_count=1).reset_index()
    vals = coin[HOURS].to_numpy(dtype=float)
    coin["peak_kw"] = np.where(np.isnan(vals).all(axis=1), np.nan,
                               np.nanmax(np.where(np.isnan(vals), -np.inf, vals), axis=1))
    coin = coin[coin["peak_kw"].notna()].copy()
    coin["name_key"] = coin["place_name"].fillna("￿")
    coin = coin.sort_values(["peak_kw", "name_key"], ascending=[False, True])
    coin["rank"] = group(coin, ["place_state", "scenario", "year"]).cumcount() + 1
    want = coin[coin["rank"] <= 10][["place_state", "scenario", "year", "rank", "place_name",
                                     "peak_kw"]]
    got = load_reports.top_places_by_peak(spark, sf_dir).toPandas()
    same_rows(got, want.astype(object))


def test_sensitivity_spread(spark, sf_dir, place):
    got = load_reports.scenario_sensitivity_spread(spark, sf_dir).toPandas()
    d = place.copy()
    d["daily_kwh"] = daily(d)
    sens = d[d["scenario"].str.startswith("sens_", na=False)]
    keys = ["place_name", "charge_category", "year"]
    agg = group(sens, keys)["daily_kwh"].agg(["size", "count", "min", "max", "mean", "std"])
    base = d[d["scenario"] == "base"].set_index(keys)["daily_kwh"]
    agg["base_kwh"] = [base.get(k, np.nan) for k in agg.index]
    agg = agg.reset_index()
    agg.columns = keys + ["runs", "runs_with_energy", "min_kwh", "max_kwh", "mean_kwh",
                          "std_kwh", "base_kwh"]
    same_rows(got, agg.astype(object), rel=1e-6)


def test_hot_block_group_share(spark, sf_dir):
    got = load_reports.hot_block_group_share(spark, sf_dir).toPandas()
    assert list(got["rank"]) == list(range(1, len(got) + 1))
    assert got["rows"].is_monotonic_decreasing
    assert 0 < got["share"].iloc[0] <= 1


def test_approx_quantiles_are_group_values(spark, sf_dir):
    from loadatlas.functions.hours import daily_energy
    from loadatlas.sources.load_curves import read_evolved_load

    got = load_reports.approx_daily_energy_quantiles(spark, sf_dir).toPandas()
    load = read_evolved_load(spark, sf_dir).select(
        "charge_category", "scenario", "year", daily_energy().alias("d")).toPandas()
    load = load[load["d"].notna()]
    for _, r in got.sample(min(20, len(got)), random_state=1).iterrows():
        vals = np.sort(load[(load["charge_category"] == r["charge_category"])
                            & (load["scenario"] == r["scenario"])
                            & (load["year"] == r["year"])]["d"].to_numpy())
        assert len(vals) == r["n"]
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            exact = math.ceil(q * len(vals))
            ranks = np.nonzero(vals == r[col])[0] + 1
            assert len(ranks) and min(abs(ranks - exact)) <= 0.01 * len(vals) + 1
