"""Helpers for inspecting the physical plans of a job's writes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrameWriter

from shelfcast.session import changed_settings


def capture_write_shuffles(
    spark, monkeypatch, job: Callable[[], object]
) -> tuple[object, list[set[str]]]:
    """Run ``job`` with a 1-byte auto-broadcast threshold.

    Return its result and the column names of each shuffle in its write plans.
    """
    shuffles = []

    def record_shuffles(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            record_shuffles(node.executedPlan())
        if node.nodeName() == "Exchange":
            shuffles.append(set(node.schema().fieldNames()))
        for index in range(node.children().size()):
            record_shuffles(node.children().apply(index))

    def wrap_write(write):
        def wrapper(writer, *args, **kwargs):
            record_shuffles(writer._df.select("*")._jdf.queryExecution().executedPlan())
            write(writer, *args, **kwargs)

        return wrapper

    with monkeypatch.context() as patch, changed_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": 1}
    ):
        for name in ("parquet", "saveAsTable"):
            patch.setattr(
                DataFrameWriter, name, wrap_write(getattr(DataFrameWriter, name))
            )
        return job(), shuffles
