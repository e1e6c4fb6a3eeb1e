"""Row-set comparison of a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = ("labeled_lines", "label_index", "corpus_files", "post_stream", "post_labels",
          "documents", "labels")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _plain(v):
    """Timestamps as naive UTC; DuckDB returns them with a UTC zone."""
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _norm(v):
    v = _plain(v)
    if isinstance(v, float):
        return ("f", round(v, 6))
    if isinstance(v, decimal.Decimal):
        return ("d", str(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("n",)
    return ("v", v)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, decimal.Decimal) or isinstance(b, decimal.Decimal):
        return decimal.Decimal(str(a)) == decimal.Decimal(str(b))
    return a == b


def assert_same_rows(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    got = [tuple(_plain(v) for v in r) for r in spark_df.collect()]
    expected = [tuple(_plain(v) for v in r) for r in con.sql(sql).fetchall()]
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    got.sort(key=lambda r: tuple(_norm(v) for v in r))
    expected.sort(key=lambda r: tuple(_norm(v) for v in r))
    for g, e in zip(got, expected):
        assert len(g) == len(e) and all(_close(a, b) for a, b in zip(g, e)), f"{g} != {e}"
