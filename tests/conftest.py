"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import math
import os
import sys
import tempfile
from pathlib import Path

import pytest

REPO = Path(__file__).resolve().parents[1]
if str(REPO) not in sys.path:
    sys.path.insert(0, str(REPO))
# Python workers started by Spark import the package from the same place.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [str(REPO), os.environ.get("PYTHONPATH")]))

DATA = Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    session = (SparkSession.builder.master("local[8]").appName("matchcast-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.driver.memory", "8g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    sc = session.sparkContext
    if not session.conf.get("spark.checkpoint.dir", None) and sc.getCheckpointDir() is None:
        # only where the environment names no shared folder
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


def folder(name: str) -> str:
    return str(DATA / name)


def rows_equal(actual, expected, rel=1e-9):
    """Compare two row lists as multisets, floats within a relative tolerance."""
    def norm(v):
        if isinstance(v, float) and math.isnan(v):
            return None
        if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
            return v.replace(tzinfo=None)
        return v

    def key(r):
        return repr(tuple(None if isinstance(x, float) else x for x in r))

    a = sorted([tuple(norm(x) for x in r) for r in actual], key=key)
    e = sorted([tuple(norm(x) for x in r) for r in expected], key=key)
    if len(a) != len(e):
        return False, f"row counts {len(a)} != {len(e)}"
    for x, y in zip(a, e):
        for p, q in zip(x, y):
            same = (math.isclose(p, q, rel_tol=rel, abs_tol=rel)
                    if isinstance(p, float) and isinstance(q, float) else p == q)
            if not same:
                return False, f"first difference: {x} vs {y}"
    return True, ""


def frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)
