"""Compare a Spark result with a DuckDB statement over the same landed tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("measure_log", "building_log", "connection_log")


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.sql(sql).df()


def _normalise(frame: pd.DataFrame) -> pd.DataFrame:
    out = frame.copy()
    for col in out.columns:
        series = out[col]
        if pd.api.types.is_datetime64_any_dtype(series):
            if getattr(series.dt, "tz", None) is not None:
                series = series.dt.tz_convert("UTC").dt.tz_localize(None)
            out[col] = series.astype("datetime64[us]")
        elif series.dtype == object and len(series.dropna()) and hasattr(series.dropna().iloc[0], "isoformat") \
                and not isinstance(series.dropna().iloc[0], str):
            out[col] = pd.to_datetime(series)
    return out


def _is_null(x) -> bool:
    try:
        return bool(pd.isna(x))
    except (TypeError, ValueError):
        return False


def spark_result(df) -> pd.DataFrame:
    return df.toPandas()


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str],
                rel: float = 1e-9, abs_tol: float = 1e-6) -> None:
    """Same columns, same key set and equal values (floats within a tolerance)."""
    actual, expected = _normalise(actual), _normalise(expected)
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = actual.sort_values(keys, na_position="first").reset_index(drop=True)
    e = expected.sort_values(keys, na_position="first").reset_index(drop=True)
    for col in a.columns:
        av, ev = a[col].tolist(), e[col].tolist()
        for i, (x, y) in enumerate(zip(av, ev)):
            x_null = _is_null(x)
            y_null = _is_null(y)
            if x_null or y_null:
                assert x_null and y_null, f"{col} row {i}: {x!r} != {y!r}\n{a.iloc[i].to_dict()}"
                continue
            if isinstance(x, float) or isinstance(y, float):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), \
                    f"{col} row {i}: {x!r} != {y!r}\n{a.iloc[i].to_dict()}"
            else:
                assert x == y, f"{col} row {i}: {x!r} != {y!r}\n{a.iloc[i].to_dict()}\n{e.iloc[i].to_dict()}"
