"""Incremental place roll-up: equals the batch roll-up, survives a failed run."""

from __future__ import annotations

import datetime as dt

import pytest
from oracle import same_rows

from loadatlas.plans import incremental_rollup as I
from loadatlas.plans import load_rollup
from loadatlas.sources.load_curves import read_evolved_load
from loadatlas.sources.tables import read_table

CUTOFF = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def test_runs_add_up_to_the_batch_rollup(spark, sf_dir, workdir):
    got = I.incremental_place_rollup(spark, sf_dir, state_dir=workdir).toPandas()
    want = load_rollup.load_rollup_by_place(spark, sf_dir).toPandas()
    same_rows(got, want)
    assert I.last_commit(spark, workdir) == 2
    load = read_evolved_load(spark, sf_dir)
    xw = read_table(spark, sf_dir, "place_crosswalk")
    assert I.merge_new_files(spark, load, xw, workdir) == 2  # nothing new: no run


def test_failed_run_is_redone_once(spark, sf_dir, workdir, monkeypatch):
    load = read_evolved_load(spark, sf_dir)
    xw = read_table(spark, sf_dir, "place_crosswalk")
    assert I.merge_new_files(spark, load, xw, workdir, as_of=CUTOFF) == 1
    before = I.stored_rollup(spark, workdir).toPandas()

    def fail(*args, **kwargs):
        raise RuntimeError("stopped midway")

    # The second run stops before it computes, and again after writing all but the commit row.
    for step in ("pair_sums", "make_current"):
        with monkeypatch.context() as m:
            m.setattr(I, step, fail)
            with pytest.raises(RuntimeError):
                I.merge_new_files(spark, load, xw, workdir)
        same_rows(I.stored_rollup(spark, workdir).toPandas(), before)
    assert I.last_commit(spark, workdir) == 1
    assert I.merge_new_files(spark, load, xw, workdir) == 2
    assert I.merge_new_files(spark, load, xw, workdir) == 2
    same_rows(I.stored_rollup(spark, workdir).toPandas(),
              load_rollup.load_rollup_by_place(spark, sf_dir).toPandas())
