"""Comparison helpers shared by the tests."""

import datetime as dt
import math
import os

import pandas as pd
import pytest


def data_dir(sf: str) -> str:
    base = os.environ.get("TEST_DATA_DIR")
    if not base:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(base, sf)


def normalise(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v)) for k, v in value.items()))
    return value


def rows_of(pdf: pd.DataFrame, columns):
    out = []
    for rec in pdf[list(columns)].itertuples(index=False):
        out.append(tuple(normalise(v) for v in rec))
    return out


def _close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, tol: float = 1e-6):
    cols = list(got.columns)
    assert cols == list(expected.columns), (cols, list(expected.columns))
    g = sorted(rows_of(got, cols), key=sort_key)
    e = sorted(rows_of(expected, cols), key=sort_key)
    assert len(g) == len(e), (len(g), len(e))
    bad = [(x, y) for x, y in zip(g, e) if not _close(x, y, tol)]
    assert not bad, bad[:5]
