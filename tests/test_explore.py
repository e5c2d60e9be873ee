"""Exploratory reports on small inputs made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.operators import explore, profile
from tests.rows import raw_frame, raw_row

KINDS = "hour int, day_of_week int, is_weekend int, severity_level int, arrest boolean, domestic boolean, is_high_severity int"


def test_correlations_equal_those_over_all_rows(spark):
    rng = random.Random(2)
    rows = [(rng.randrange(24), d := rng.randrange(7), int(d > 4), s := rng.randrange(1, 10), rng.random() < s / 12, False, int(s > 7)) for _ in range(500)]
    rows += [(None, 3, 0, 2, True, False, 0), (5, None, None, 9, None, False, 1)]
    found = {(r["var1"], r["var2"]): r["r"] for r in explore.correlation_matrix(spark.createDataFrame(rows, KINDS)).collect()}
    names = explore.CORRELATION_VARIABLES
    assert list(found) == [(a, b) for a in names for b in names]
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            both = np.array([(r[i], r[j]) for r in rows if r[i] is not None and r[j] is not None], float)
            want = None if "domestic" in (a, b) else 1.0 if a == b else pytest.approx(np.corrcoef(both.T)[0, 1], abs=1e-12)
            assert found[a, b] == want == found[b, a]
    top = explore.top_correlations(spark.createDataFrame(rows, KINDS), 2).collect()
    assert [(r["var1"], r["var2"]) for r in top] == [("day_of_week", "is_weekend"), ("severity_level", "is_high_severity")]


def test_the_matrix_of_no_rows_is_whole_and_empty(spark):
    found = explore.correlation_matrix(spark.createDataFrame([], KINDS)).collect()
    assert len(found) == 49 and {r["r"] for r in found} == {None}


def test_a_sample_has_its_size_and_does_not_depend_on_partitions(spark):
    geo = spark.range(3000).select("id", *[F.lit(1.5).alias(c) for c in ("latitude", "longitude")], F.lit("Theft").alias("primary_type"), F.lit(5).alias("severity_level"))
    first = {r["id"] for r in explore.geo_sample(geo, 200).collect()}
    assert len(first) == 200 and first == {r["id"] for r in explore.geo_sample(geo.repartition(7), 200).collect()}
    assert 1100 < sum(first) / 200 < 1900 and first != {r["id"] for r in explore.geo_sample(geo, 200, seed=1).collect()}
    assert explore.geo_sample(geo, 5000).count() == 3000


def test_areas_are_counted_by_code(spark):
    raw = raw_frame(spark, [raw_row(1, district="008", beat="0832"), raw_row(2, district="8", beat="0833"), raw_row(3, district="9.0", beat=None, lat=None), raw_row(4, district="junk", beat="0833")])
    found = profile.geo_coverage(raw).first()
    assert (found["districts"], found["beats"], found["wards"], found["with_latitude"], found["latitude_pct"]) == (2, 2, 1, 3, 75.0)
