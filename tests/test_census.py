"""Census demographics: number parsing, name cleaning, thresholds and audits."""

from __future__ import annotations

import os

import pytest
from oracle import duckdb_over, same_rows
from pyspark.sql import functions as F

from loadatlas.functions.text import clean_place_name, parse_number
from loadatlas.operators import census as C
from loadatlas.plans import block_group_demographics as BG
from loadatlas.plans import census_places
from loadatlas.schema import ACS_CODES, ACS_NAMES


def test_parse_number(spark):
    cases = [("10001", 10001.0), (" 12.5 ", 12.5), ("1e3", 1000.0), ("-666666666", -666666666.0),
             ("3.0", 3.0), ("NaN", None), ("N/A", None), ("", None), (None, None), ("12d", None),
             ("1,000", None), ("+4", 4.0), (".5", 0.5)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "v string")
    got = [r[0] for r in df.select(parse_number(F.col("v"))).collect()]
    assert got == [want for _, want in cases]


def test_clean_place_name(spark):
    cases = [("Los Angeles city, California", "Los Angeles"), ("Paradise CDP, Nevada", "Paradise"),
             ("Paradise\u00a0CDP, Nevada", "Paradise"), ("Twin  Falls city, Idaho", "Twin  Falls"),
             ("Salt Lake City city, Utah", "Salt Lake City"), ("Carson City, Nevada", "Carson City"),
             ("Gilbert town, Arizona", "Gilbert town"),
             ("Indianapolis city (balance), Indiana", "Indianapolis (balance)"),
             ("Islamorada, Village of Islands village, Florida", "Islamorada"),
             ("Big cityscape CDP, X", "Bigscape"), ("Plain", "Plain")]
    df = spark.createDataFrame([(c,) for c, _ in cases], "v string")
    got = [r[0] for r in df.select(clean_place_name(F.col("v"))).collect()]
    assert got == [want for _, want in cases]


def acs_row(name, pop, state="01", place="00001"):
    return (name, pop, *["1"] * (len(ACS_CODES) - 1), state, place)


def test_thresholds_and_duplicate_audit(spark):
    schema = "NAME string, " + ", ".join(f"{c} string" for c in ACS_CODES) + \
        ", state string, place string"
    acs = spark.createDataFrame([
        acs_row("A city, S", "10001"), acs_row("A CDP, S", "20000", place="00002"),
        acs_row("B city, S", "10000"), acs_row("C city, S", "N/A"), acs_row("D city, S", "NaN"),
        acs_row("E city, S", "-666666666"), acs_row("F city, S", "50000", state="71"),
        acs_row("G city, S", "50000", state="02"), acs_row("G city, S", "50000", state="02")],
        schema)
    states = spark.createDataFrame([("01", "One", "OO"), ("02", "Two", "TT"), ("03", "Three", "HH")],
                                   "FIPS string, State_Name string, Abbreviation string")
    typed = C.typed_acs_places(acs, states)
    assert typed.columns == ["NAME", *ACS_NAMES, "state_fips", "place"]
    assert typed.count() == 8  # the territory (71) drops out, repeats stay
    pop = C.populous_places(typed)
    assert sorted(r["NAME"] for r in pop.collect()) == ["A", "A", "G", "G"]
    assert {r["GEOID"] for r in pop.collect()} == {"0100001", "0100002", "0200001"}
    audit = {r["state_fips"]: r for r in C.duplicate_name_audit(pop, states).collect()}
    assert (audit["01"]["places"], audit["01"]["duplicate_names"]) == (2, 1)
    assert audit["02"]["has_duplicate_names"] and audit["02"]["places"] == 2
    assert (audit["03"]["places"], audit["03"]["has_duplicate_names"]) == (0, False)


def test_place_type_and_area_filter(spark):
    df = spark.createDataFrame([("25", 2220001), ("06", 3000000), ("6", 3000000), ("47", 3000000),
                                (None, 3000000), ("25", 2220000), ("25", None)],
                               "LSAD string, ALAND long")
    assert C.filter_place_type_and_area(df).count() == 2


def test_rates_null_rules(spark):
    incomes = [n for n in ACS_NAMES if n.startswith("income_")]
    cols = ["GEOID", "NAME", "STATE", "unemployed", "civilian_labor", "bachelors", "masters",
            "doctorate", "pop_above_25"] + incomes
    row = ["1", "A", "S", 5.0, 100.0, 1.0, 1.0, 1.0, 0.0] + [1.0] * 16
    bad = ["2", "B", "S", -666666666.0, 100.0, 1.0, None, 1.0, 10.0] + [0.0] * 16
    df = spark.createDataFrame([row, bad], ", ".join(
        f"{c} {'string' if i < 3 else 'double'}" for i, c in enumerate(cols)))
    got = {r["GEOID"]: r for r in C.demographic_rates(df).collect()}
    assert got["1"]["unemployment_rate"] == 0.05 and got["1"]["degree_share"] is None
    assert got["1"]["income_100k_plus_share"] == 0.25
    assert got["2"]["unemployment_rate"] is None and got["2"]["degree_share"] is None
    assert got["2"]["income_100k_plus_share"] is None


def test_block_groups_by_state_written_per_state(spark, sf_dir, workdir):
    df = BG.block_group_demographics(spark, sf_dir)
    assert df.columns == ["GEOID", "NAME", *ACS_NAMES, "state_abbr"]
    out = os.path.join(workdir, "bg")
    BG.write_by_state(df, out)
    BG.write_by_state(df.where(F.col("state_abbr") == df.first()["state_abbr"]), out)
    back = spark.read.parquet(f"{out}/*_BGs")
    assert back.count() == df.count()  # rewriting one state replaced only that state
    states = {r["state_abbr"] for r in df.select("state_abbr").distinct().collect()}
    assert set(os.listdir(out)) == {f"{state}_BGs" for state in states}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_typed_places_match_duckdb(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    got = census_places.typed_acs_places(spark, tables).toPandas()
    want = duckdb_over(tables).sql(census_places.TYPED_ACS_PLACES_SQL).df()
    same_rows(got, want)
