"""Helpers for reading shuffle metrics from a query's executed plan."""

from __future__ import annotations

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame


def _walk_plan(plan: JavaObject) -> Iterator[JavaObject]:
    yield plan
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from _walk_plan(plan.plan())
    for index in range(plan.children().size()):
        yield from _walk_plan(plan.children().apply(index))


def count_shuffled_rows(rows: DataFrame, column: str) -> int:
    """Collect ``rows`` and return the total number of records written by shuffles that include ``column``."""
    rows.collect()
    shuffles = (
        node
        for node in _walk_plan(rows._jdf.queryExecution().executedPlan())
        if node.nodeName() == "Exchange"
    )
    matching_shuffles = (
        node for node in shuffles if column in node.schema().fieldNames()
    )
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in matching_shuffles
    )
