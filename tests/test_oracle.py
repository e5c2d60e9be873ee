"""Each job with a reference statement must return the same rows as DuckDB over the same tables."""

import datetime as dt
import decimal
import os

import duckdb
import pytest

from blotter.operators.sql import load_all
from blotter.plans import catalog

TABLES = ["incident_reports", "incident_revisions", "raw_extract_lines", "offense_codes", "police_beats"]
STATEMENTS = load_all()


def _norm(v):
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(data_root):
    con = duckdb.connect()
    d = os.path.join(data_root, "sf0.01")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(d, t + '.parquet')}')")
    return con, d


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_reference_sql(spark, duck, name):
    con, d = duck
    want = con.execute(STATEMENTS[name]).fetchall()
    got = getattr(catalog, name)(spark, d).collect()
    assert len(got) == len(want)
    assert _rows(got) == _rows(want)


DUCK_TYPES = {"BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "VARCHAR": "string", "BOOLEAN": "boolean",
              "DATE": "date", "TIMESTAMP": "timestamp_ntz"}


def _duck_type(t) -> str:
    t = str(t)
    if t.startswith("DECIMAL"):
        return t.lower().replace(" ", "")
    if t.endswith("[]"):
        return f"array<{_duck_type(t[:-2])}>"
    return DUCK_TYPES.get(t, t)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_reference_sql_has_job_schema(spark, duck, name):
    con, d = duck
    rel = con.sql(STATEMENTS[name])
    want = [(c, _duck_type(t)) for c, t in zip(rel.columns, rel.types)]
    got = [(f.name, f.dataType.simpleString()) for f in getattr(catalog, name)(spark, d).schema.fields]
    assert got == want
