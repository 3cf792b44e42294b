"""Control whether partitioned writes use concurrent output writers or sort rows and write one file at a time."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Condition

from pyspark.sql import SparkSession

_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"

_conf_condition = Condition()
_active_writes: list[int] = []
_before: dict[SparkSession, str] = {}


@contextmanager
def open_files(spark: SparkSession, most: int) -> Iterator[None]:
    """Allow each write task up to ``most`` open files before it falls back to sorting. With 0, tasks always sort.

    Spark only exposes this as a session config, which must not change between planning and executing a write.
    Concurrent writes therefore share it, a write needing a different value blocks, and the last to finish restores it.
    """
    with _conf_condition:
        _conf_condition.wait_for(
            lambda: not _active_writes or _active_writes[0] == most
        )
        _before.setdefault(spark, spark.conf.get(_MAX_WRITERS_CONF))
        spark.conf.set(_MAX_WRITERS_CONF, most)
        _active_writes.append(most)
    try:
        yield
    finally:
        with _conf_condition:
            _active_writes.pop()
            _conf_condition.notify_all()
            while _before and not _active_writes:
                session, original_value = _before.popitem()
                session.conf.set(_MAX_WRITERS_CONF, original_value)
