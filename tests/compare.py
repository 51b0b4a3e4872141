"""Result comparison for tests: DuckDB oracle and order-insensitive frame equality."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "series_catalog",
    "bronze_observations",
    "monetary_responses",
    "quote_responses",
    "fetch_attempts",
]


class DuckOracle:
    """Runs SQL statements over a table folder, each table a view under its name."""

    def __init__(self) -> None:
        self._cons: dict[str, duckdb.DuckDBPyConnection] = {}

    def _con(self, tables_dir: str) -> duckdb.DuckDBPyConnection:
        if tables_dir not in self._cons:
            con = duckdb.connect()
            con.execute("SET TimeZone = 'UTC'")
            for t in TABLES:
                path = os.path.join(tables_dir, f"{t}.parquet")
                if os.path.exists(path):
                    con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
            self._cons[tables_dir] = con
        return self._cons[tables_dir]

    def query(self, tables_dir: str, sql: str) -> pd.DataFrame:
        return self._con(tables_dir).execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    return v


def _records(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        rows.append(tuple(_norm(v) for v in rec))
    return rows


def _sort_key(row: tuple):
    return tuple((v is None, str(type(v)), v if v is not None else 0) if not isinstance(v, float)
                 else (False, "num", round(v, 6)) for v in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if isinstance(a, float) or isinstance(b, float):
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_) or (
                math.isinf(a) and a == b
            )
        return a == b
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b and a.time() == dt.time(0)
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        return b.date() == a and b.time() == dt.time(0)
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str] | None = None,
                     rel: float = 1e-9, abs_: float = 1e-9) -> None:
    """Order-insensitive equality of two frames with the same column names."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(actual.columns)
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a_rows = _records(actual, cols)
    e_rows = _records(expected, cols)
    if key:
        idx = [cols.index(k) for k in key]
        a_rows.sort(key=lambda r: _sort_key(tuple(r[i] for i in idx)))
        e_rows.sort(key=lambda r: _sort_key(tuple(r[i] for i in idx)))
    else:
        a_rows.sort(key=_sort_key)
        e_rows.sort(key=_sort_key)
    bad = []
    for ra, re_ in zip(a_rows, e_rows):
        for c, x, y in zip(cols, ra, re_):
            if not _close(x, y, rel, abs_):
                bad.append((c, ra, re_))
                break
        if len(bad) >= 5:
            break
    assert not bad, "mismatched rows (column, actual, expected):\n" + "\n".join(map(str, bad))


def spark_rows(df) -> pd.DataFrame:
    """Collect a Spark DataFrame as pandas with plain Python values."""
    rows = df.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns, dtype=object)
