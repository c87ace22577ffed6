"""Plan shape of the roll-up: pushed filters, pruned columns, no Python, no cross product."""

from __future__ import annotations

import contextlib
import io

from loadatlas.plans import block_group_demographics, load_rollup


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue()


def test_rollup_plan(spark, sf_dir):
    text = plan_text(load_rollup.load_rollup_by_place(spark, sf_dir))
    assert "StringStartsWith(source_file,evolved_)" in text
    assert "ReadSchema: struct<destination_bgrp:string,charger_type:string,place_name:string," \
           "weight:double>" in text
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoop"):
        assert banned not in text
    assert "HashAggregate" in text and "partial_sum" in text


def test_block_group_plan_has_no_python(spark, sf_dir):
    text = plan_text(block_group_demographics.block_group_demographics(spark, sf_dir))
    assert "EvalPython" not in text and "CartesianProduct" not in text
