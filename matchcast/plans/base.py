"""The calling convention shared by all plans."""

from __future__ import annotations

import functools

from pyspark.sql import SparkSession

from matchcast.sources.tables import Tables


def plan(fn):
    """Let a plan taking a `Tables` catalogue also be called as
    `fn(spark, folder, **params)`.

    Results are kept per catalogue and parameters, so a sub-plan used by
    several branches of a larger plan is one DataFrame: its exchanges are
    identical and Spark runs them once and reuses them.
    """

    @functools.wraps(fn)
    def wrapper(source, folder: str | None = None, /, **params):
        if isinstance(source, SparkSession):
            if folder is None:
                raise TypeError(f"{fn.__name__}(spark, folder) needs the input folder")
            source = Tables(source, folder)
        elif folder is not None:
            raise TypeError(f"{fn.__name__} takes a folder only with a SparkSession")
        key = f"plan:{fn.__module__}.{fn.__name__}:{sorted(params.items())!r}"
        return source.memo(key, lambda: fn(source, **params))

    return wrapper
