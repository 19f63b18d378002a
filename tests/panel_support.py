"""Helpers that the tests share: the tables' folder and row comparison."""

import datetime as dt
import math
import os

import pytest


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


def canonical(value):
    """A comparable, hashable form of one result value."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.10g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(canonical(v) for v in value)
    return value


def canonical_rows(rows):
    return [tuple(canonical(v) for v in row) for row in rows]


def sort_key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def assert_same_rows(actual, expected, ordered=False):
    a, e = canonical_rows(actual), canonical_rows(expected)
    if not ordered:
        a, e = sorted(a, key=sort_key), sorted(e, key=sort_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert x == y, f"row {i}: {x} != {y}"
