"""A full rebuild that was stopped partway and run again stores what each mart's own job returns."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.plans import build
from marketlens.sources.versions import read_table
from support import data_dir


def _content(df) -> tuple:
    """Row count and order-free hash of all rows."""
    hashed = F.xxhash64(*df.columns).cast("decimal(38,0)")
    return tuple(df.agg(F.count(F.lit(1)), F.sum(hashed)).first())


def test_rebuild_after_a_stop_equals_each_job(spark, scratch_dir, monkeypatch):
    folder, write = data_dir("sf0.001"), build.replace_table

    def stop_at_payments(df, path, *rest):
        if os.path.basename(path) == "fct_payments":
            raise RuntimeError("stopped")
        return write(df, path, *rest)

    with monkeypatch.context() as patch:
        patch.setattr(build, "replace_table", stop_at_payments)
        with pytest.raises(RuntimeError, match="stopped"):
            jobs.build_all_marts(spark, folder, scratch_dir)
    counts = jobs.build_all_marts(spark, folder, scratch_dir).collect()
    assert len(counts) == 15
    for name, _rows in counts:
        stored = read_table(spark, os.path.join(scratch_dir, name))
        assert _content(stored) == _content(getattr(jobs, name)(spark, folder)), name
