"""Intermediate results that the jobs of one application share while their input tables stay the same."""

from __future__ import annotations

import threading
from collections.abc import Callable, Hashable
from typing import TypeVar

from pyspark.sql import SparkSession

Result = TypeVar("Result")
_results: dict[tuple, object] = {}
_building = threading.RLock()


def input_state(spark: SparkSession, path: str) -> tuple[tuple[str, int, int], ...]:
    """Name, size and modification time of every file of a table: changes when the table does."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    return tuple(sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in found))


def shared(spark: SparkSession, key: tuple[Hashable, ...], build: Callable[[], Result]) -> Result:
    """``build()``, made once per session and ``key``.

    The key names the result, the state of its input tables and all settings
    that it depends on.  Large parts of the result must be stored tables.
    """
    with _building:
        if (spark, *key) not in _results:
            _results[(spark, *key)] = build()
        return _results[(spark, *key)]
