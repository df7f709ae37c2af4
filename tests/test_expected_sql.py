"""Queries against their SQL statements run by DuckDB on the same tables."""

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from hoplens.plans import queries as q
from hoplens.plans import expected_sql
from hoplens.sources.landed import LANDED_TABLES, table_path


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return round(v.timestamp(), 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED_TABLES:
        path = table_path(folder, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("name", sorted(expected_sql.ORACLE_SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_equals_sql(spark, data_root, folder, name):
    d = os.path.join(data_root, folder)
    if not os.path.isdir(d):
        pytest.skip(f"no {folder} tables beside the scale folders")
    con = _duck(d)
    try:
        want = con.execute(expected_sql.ORACLE_SQL[name]).fetchall()
    finally:
        con.close()
    got = getattr(q, name)(spark, d)
    assert _rows(got.collect()) == _rows(want)
