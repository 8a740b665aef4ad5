"""Comparison helpers for the tests."""

import math

import duckdb
import pandas as pd

INPUT_TABLES = ["grade_records", "grade_cells", "student_programs", "student_cells",
                "course_versions", "course_staff", "course_cells", "academic_terms"]


def _cell(v):
    if isinstance(v, dict):
        return tuple(sorted((k, _cell(x)) for k, x in v.items()))
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_cell(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_cell(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    return v


def rows(df_pandas: pd.DataFrame) -> list[tuple]:
    out = [tuple(_cell(v) for v in r) for r in df_pandas.itertuples(index=False, name=None)]
    return sorted(out, key=repr)


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-12) -> None:
    assert list(got.columns) == list(want.columns)
    a, b = rows(got), rows(want)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-15), (x, y)
            else:
                assert _norm(u) == _norm(v), (x, y)


def _norm(v):
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    if isinstance(v, tuple):
        return tuple(_norm(x) for x in v)
    return v


def duck(base_dir: str):
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con
