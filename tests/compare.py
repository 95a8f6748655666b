"""Order-insensitive comparison of two pandas frames, doubles rounded to six places."""

import datetime
import math

import pandas as pd


def _cell(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        if (v.hour, v.minute, v.second, v.microsecond) == (0, 0, 0, 0):
            return v.date().isoformat()
        return v.isoformat(sep=" ")
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, float):
        return int(v) if v.is_integer() and abs(v) < 2 ** 53 else round(v, 6)
    if isinstance(v, (int, str, bool)):
        return v
    return str(v)


def canonical(df: pd.DataFrame, columns: list[str] | None = None) -> list[tuple]:
    cols = columns or list(df.columns)
    rows = [tuple(repr(_cell(v)) for v in row) for row in df[cols].astype(object).itertuples(index=False)]
    return sorted(rows)


def assert_same_rows(expected: pd.DataFrame, got: pd.DataFrame) -> None:
    cols = list(expected.columns)
    assert set(cols) <= set(got.columns), (cols, list(got.columns))
    a, b = canonical(expected, cols), canonical(got, cols)
    assert len(a) == len(b), (len(a), len(b))
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, diff[:5]
