"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from tillroll.session import local_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tillroll-tests-", dir="/tmp")
    session = local_session(cores=4, shuffle_partitions=4, scratch=scratch, driver_memory="4g")
    yield session
    session.stop()


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, 6)
    if hasattr(v, "isoformat"):
        return v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return round(float(v), 6)
    return v


def close_rows(left, right, rel=1e-6):
    """Compare two lists of tuples as multisets, numbers within a tolerance."""
    assert len(left) == len(right), f"row counts differ: {len(left)} != {len(right)}"

    def key(row):
        return tuple((v is not None, str(_norm(v))) for v in row)

    a = sorted(left, key=key)
    b = sorted(right, key=key)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    assert u is v, (x, y)
                elif math.isnan(u) or math.isnan(v):
                    assert math.isnan(u) and math.isnan(v), (x, y)
                else:
                    assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-6), (x, y)
            else:
                assert _norm(u) == _norm(v), (x, y)
