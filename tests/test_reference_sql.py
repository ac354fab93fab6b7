"""Reports compared with independent DuckDB SQL over the same tables."""

from datetime import datetime
from decimal import Decimal

import duckdb
import pytest

from spokewise.plans import landing_reports, queries
from spokewise.plans.reference_sql import reference_sql
from tests.conftest import data_dir

TABLES = ("stations", "bikes", "riders", "rentals", "role_map", "landed_lines")
SQL = reference_sql()


def report(name):
    return getattr(queries, name, None) or getattr(landing_reports, name)


def normal(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(records):
    return sorted((tuple(normal(v) for v in r) for r in records), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_report_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    want_rel = con.execute(SQL[name])
    columns = [d[0] for d in want_rel.description]
    want = rows_of(want_rel.fetchall())
    got_df = report(name)(spark, folder)
    assert got_df.columns == columns
    assert rows_of(got_df.collect()) == want
