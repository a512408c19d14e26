"""Shared fixtures: one local Spark session, the test-data folders, DuckDB."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from stockcast.session import build_session, ensure_checkpoint_dir

RAW_TABLES = [
    "store_orders", "order_items", "order_payments", "order_reviews", "customers", "sellers",
    "products", "geolocation", "category_translation", "batch_orders", "batch_order_items",
    "batch_customers", "batch_order_payments",
]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", 2)
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4)
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="stockcast-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()
    try:
        import decimal
        if isinstance(v, decimal.Decimal):
            return round(float(v), 6)
    except ImportError:
        pass
    return v


def _close(a, b, rel=1e-6, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return _norm(a) == _norm(b)


def sort_key(row):
    return tuple((v is None, str(_norm(v))) for v in row)


def assert_same_rows(spark_df, duck_rows, columns=None, rel=1e-6):
    """Compare a Spark result with DuckDB rows as multisets, numbers with a tolerance."""
    cols = columns or spark_df.columns
    got = [tuple(r[c] for c in cols) for r in spark_df.select(*cols).collect()]
    want = [tuple(r) for r in duck_rows]
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    got.sort(key=sort_key)
    want.sort(key=sort_key)
    for g, w in zip(got, want):
        assert all(_close(a, b, rel) for a, b in zip(g, w)), f"\nspark: {g}\nsql:   {w}"


def compare_with_sql(spark_df, data_dir, name, rel=1e-6):
    from stockcast import reference_sql
    con = duck(data_dir)
    cols = spark_df.columns
    rows = con.execute(f"SELECT {', '.join(chr(34) + c + chr(34) for c in cols)} FROM ({reference_sql.statement(name)})").fetchall()
    assert_same_rows(spark_df, rows, cols, rel)
