"""The command line: run all stages from a configuration, or one query."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs.end_to_end import RunConfig, run_stages, stored_row_counts
from shelfcast.plans import (
    audits,
    datasets,
    demand,
    history,
    models,
    panel,
    sales,
    scaling,
    trends,
)
from shelfcast.session import get_session


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in (
            sales,
            trends,
            panel,
            history,
            scaling,
            audits,
            demand,
            datasets,
            models,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _list(arguments: argparse.Namespace) -> None:
    for name, function in available_queries().items():
        print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")


def _query(arguments: argparse.Namespace) -> None:
    result_df = available_queries()[arguments.name](
        get_session(arguments.master), arguments.data_dir
    )
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show()


def _run(arguments: argparse.Namespace) -> None:
    config = RunConfig.from_mapping(
        json.loads(arguments.config.read_text(encoding="utf-8"))
    )
    spark = get_session(arguments.master)
    run_stages(
        spark, config, stop_after=arguments.stop_after, redo_from=arguments.redo_from
    )
    stored_row_counts(spark, config).groupBy("run_no", "stage").sum(
        "row_count"
    ).orderBy("run_no").show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfcast", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit sets"
    )
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="name and describe the queries").set_defaults(
        command=_list
    )

    query_parser = subparsers.add_parser(
        "query", help="run one query on a folder of raw tables"
    )
    query_parser.add_argument("name", choices=available_queries(), metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing its first rows",
    )
    query_parser.set_defaults(command=_query)

    run_parser = subparsers.add_parser(
        "run", help="run every unfinished stage from the raw tables to the predictions"
    )
    run_parser.add_argument(
        "config", type=Path, help="JSON file with the paths, periods and seed"
    )
    run_parser.add_argument(
        "--stop-after", metavar="STAGE", help="the last stage to run this time"
    )
    run_parser.add_argument(
        "--redo-from",
        metavar="STAGE",
        help="run this stage and the later ones even if finished",
    )
    run_parser.set_defaults(command=_run)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    arguments.command(arguments)
