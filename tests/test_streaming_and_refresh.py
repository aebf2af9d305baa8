"""Streaming jobs equal their batch counterparts and survive restarts; the refresh job resumes."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from comarca.plans import datasets, refresh
from comarca.plans.refresh import regional_refresh
from comarca.streaming import jobs


def _split_copy(source: str, name: str, parts: int) -> tuple[str, str, list[str]]:
    """A folder with the other tables, the still empty folder of ``name``, and its rows in ``parts`` files."""
    folder = tempfile.mkdtemp(prefix="stream-in-")
    for table in ("census_sheet", "employment_records", "school_register", "activity_catalogue"):
        if table != name:
            shutil.copy(os.path.join(source, f"{table}.parquet"), folder)
    table = pq.read_table(os.path.join(source, f"{name}.parquet"))
    step = -(-table.num_rows // parts)
    pending = []
    for i in range(parts):
        path = os.path.join(tempfile.mkdtemp(prefix="stream-part-"), f"{name}-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        pending.append(path)
    arriving = os.path.join(folder, f"{name}.parquet")
    os.makedirs(arriving)
    return folder, arriving, pending


def test_province_totals_stream_matches_batch(spark, medium):
    folder, arriving, pending = _split_copy(medium, "employment_records", 2)
    out, ck = tempfile.mkdtemp(prefix="stream-out-"), tempfile.mkdtemp(prefix="stream-ck-")
    shutil.copy(pending[0], arriving)
    jobs.employment_stream_province_totals(spark, folder, output=out, checkpoint=ck).count()
    shutil.copy(pending[1], arriving)
    totals = jobs.employment_stream_province_totals(spark, folder, output=out, checkpoint=ck)
    want = {r["province"]: r["employees"] for r in datasets.employment_by_province(spark, medium).collect()}
    assert {r["province"]: r["employees"] for r in totals.collect()} == want


def test_an_interrupted_refresh_goes_on_where_it_stopped(spark, small, monkeypatch):
    run_id = "test-" + os.path.basename(tempfile.mkdtemp())
    built = []

    def stop(*_):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patched:
        patched.setattr(refresh.reports, "employment_report", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            regional_refresh(spark, small, run_id=run_id)
    with monkeypatch.context() as patched:
        patched.setattr(refresh.normalise, "normalise_schools", lambda *_: built.append("schools"))
        stages = [row["stage"] for row in regional_refresh(spark, small, run_id=run_id).collect()]
    assert not built and len(stages) == len(set(stages)) and "province_outlines" in stages
