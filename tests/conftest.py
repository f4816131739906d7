"""Shared fixtures: one local Spark session, DuckDB views and result comparison."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "sf0.001") -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[4]").appName("termweave-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="termweave-test-"))
    yield session
    session.stop()


@pytest.fixture
def scratch(tmp_path):
    """A fresh folder for one test's files."""
    return str(tmp_path)


def duck(data_dir: str, tables: list[str]):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else repr(x)) for x in row)


def _close(a, b, rel=1e-9, abs_=1e-12) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, int):
        if a == b:
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def _round_key(row):
    return tuple(round(x, 6) if isinstance(x, float) else x for x in row)


def assert_same_rows(got: list[tuple], want: list[tuple], ordered: bool = False):
    assert len(got) == len(want), f"row counts differ: {len(got)} != {len(want)}"
    if not ordered:
        got = sorted(got, key=lambda r: _sort_key(_round_key(r)))
        want = sorted(want, key=lambda r: _sort_key(_round_key(r)))
    for g, w in zip(got, want):
        assert _close(g, w), f"row differs: {g!r} != {w!r}"


def assert_same_ranking(got: list[tuple], want: list[tuple], group: int, rank: int, item: int, value: int,
                        cut: int | None = None):
    """Ranked results: same scores at every rank; items compared where scores are not tied.

    Floating-point sums may differ in the last bit between engines, which
    can swap items whose scores are equal to nine significant digits.  At
    the last kept rank ``cut`` a tie may be with an item below the cut,
    so only the score is compared there.
    """
    assert len(got) == len(want), f"row counts differ: {len(got)} != {len(want)}"

    def sig(x):
        return float(f"{x:.9g}") if isinstance(x, float) else x

    def keyed(rows):
        return sorted(((r[group] if group is not None else None, r[rank], sig(r[value]), r[item]) for r in rows),
                      key=lambda r: _sort_key(r[:2]))

    g, w = keyed(got), keyed(want)
    assert [r[:3] for r in g] == [r[:3] for r in w]
    tied = {}
    for r in w:
        tied[(r[0], r[2])] = tied.get((r[0], r[2]), 0) + 1
    for a, b in zip(g, w):
        if tied[(b[0], b[2])] == 1 and b[1] != cut:
            assert a[3] == b[3], f"item differs at {b[:2]}: {a[3]!r} != {b[3]!r}"
