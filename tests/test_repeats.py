"""Rows whose id occurs once are neither grouped nor moved between tasks."""

import re

import pytest

from blotter.operators import clean as co
from blotter.operators import revisions as rev
from blotter.session import split_repeated
from tests.rows import raw_frame, raw_row


def test_rows_are_split_by_repeated_ids(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (3, "c"), (3, "d"), (None, "e")], "id long, v string")
    single, repeated = split_repeated(rows)
    assert [tuple(r) for r in single.collect()] == [(1, "a")]
    assert sorted((r["id"] or 0, r["v"]) for r in repeated.collect()) == [(0, "e"), (2, "b"), (2, "b"), (3, "c"), (3, "d")]


@pytest.mark.parametrize("job", [co.drop_exact_duplicates, co.clean_incidents, co.dedupe_incident_versions, rev.merge_current])
def test_single_rows_stay_in_their_task(spark, tmp_path, job):
    raw_frame(spark, [raw_row(1), raw_row(2), raw_row(2), raw_row(3), raw_row(3, desc="X")]).write.parquet(str(tmp_path / "raw"))
    out = job(spark.read.parquet(str(tmp_path / "raw")))
    assert out.count() == (4 if job in (co.drop_exact_duplicates, co.clean_incidents) else 3)
    plan = out._jdf.queryExecution().executedPlan().toString()
    first_branch = re.split(r"Aggregate|Exchange hashpartitioning", plan.split("Union", 1)[1])[0]
    assert "FileScan" in first_branch
