"""Helpers for creating and configuring a Spark session and running independent actions concurrently."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The feature jobs generate more classes than the default cache size of 100, and training reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile methods above this size, so have Spark generate several smaller ones instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Capturing the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"
_ADVISORY_PARTITION_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_MAX_CONCURRENT_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"
_PREFER_SORT_MERGE_JOIN = "spark.sql.join.preferSortMergeJoin"
_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_conf_lock = Lock()


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("shelfcast").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def _temporary_conf_default(
    spark: SparkSession, name: str, value: str
) -> Iterator[None]:
    """Temporarily set a config if it is unset. Contexts may overlap across threads; the last to exit unsets it."""
    ref_key = (spark, name)
    with _conf_lock:
        is_managed = ref_key in _conf_ref_counts or spark.conf.get(name, None) is None
        if is_managed:
            spark.conf.set(name, value)
            _conf_ref_counts[ref_key] += 1
    try:
        yield
    finally:
        with _conf_lock:
            if is_managed:
                _conf_ref_counts[ref_key] -= 1
                if not _conf_ref_counts[ref_key]:
                    del _conf_ref_counts[ref_key]
                    spark.conf.unset(name)


def limit_codegen_method_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily default to the recommended method size limit, so wide-row joins are JIT-compiled in any session."""
    return _temporary_conf_default(
        spark, _METHOD_LIMIT, RECOMMENDED_SETTINGS[_METHOD_LIMIT]
    )


@contextmanager
def wide_rows(spark: SparkSession) -> Iterator[None]:
    """Apply ``limit_codegen_method_size`` and a smaller target size for coalesced shuffle partitions.

    Spark sizes tasks by their compressed input. Panel rows expand more than tenfold when read, so every sort spills
    at the default size. Explicit session settings take precedence.
    """
    with limit_codegen_method_size(spark), _temporary_conf_default(
        spark, _ADVISORY_PARTITION_SIZE, "16m"
    ):
        yield


@contextmanager
def writing(spark: SparkSession) -> Iterator[None]:
    """Apply the ``wide_rows`` settings to a write and have Spark clean up its shuffle files afterwards.

    Otherwise the files remain until the JVM garbage-collects the plan, and a multi-step job needs disk space for all
    of them at once. Explicit session settings take precedence.
    """
    with wide_rows(spark), _temporary_conf_default(spark, _SHUFFLE_CLEANUP, "true"):
        yield


def use_concurrent_writers(
    spark: SparkSession, max_writers: int
) -> AbstractContextManager[None]:
    """Temporarily let each task write up to ``max_writers`` partitions at once instead of sorting by partition."""
    return _temporary_conf_default(spark, _MAX_CONCURRENT_WRITERS, str(max_writers))


def prefer_hash_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily prefer shuffled hash joins to sort-merge joins when one side's partitions fit in memory."""
    return _temporary_conf_default(spark, _PREFER_SORT_MERGE_JOIN, "false")


def is_broadcast_enabled(spark: SparkSession) -> bool:
    """Return whether broadcast joins are enabled in the session."""
    return not spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 4
) -> list[T]:
    """Run independent actions concurrently, so that short stages of one can use cores left idle by another.

    The actions inherit the caller's job group and tags. Results are returned in input order.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
