"""Build vocabularies for categorical features and encode values with them.

All vocabularies share one table, keyed by ``column_name`` and ``value`` (as a string). Cardinality is
unbounded, so the table is built and applied in Spark and never collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, expr, when
from pyspark.sql.types import IntegralType

from shelfcast.functions.calendar import year_month
from shelfcast.operators.quality import require_none
from shelfcast.operators.ranking import rank_by_sorting
from shelfcast.session import is_broadcast_enabled

# Vocabularies with up to this many entries are broadcast; larger ones use a shuffle join.
MAX_BROADCAST_ENTRIES = 200_000

# Embedding dimension: floor(cardinality ** exponent), clamped to [1, limit], plus one.
_WIDTH_EXPONENT = 0.37
_WIDTH_LIMIT = 49

# HyperLogLog sketches with 2 ** 14 registers estimate distinct counts with a standard error of 0.8%.
_SKETCH_BITS = 14


def unpivot_categories(
    rows: DataFrame, columns: Sequence[str], *passthrough_columns: str
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``value`` rows, dropping nulls and keeping ``passthrough_columns``."""
    stack_args = ", ".join(f"'{name}', string({name})" for name in columns)
    unpivoted = rows.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (column_name, value)",
        *passthrough_columns,
    )
    return unpivoted.filter("value IS NOT NULL")


def build_vocabularies(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct values with their ``row_count`` and ``code``, their index in ascending order.

    Integers sort numerically and strings sort bytewise. Codes are contiguous and start at 0.
    """
    integer_columns = [
        name for name in columns if isinstance(rows.schema[name].dataType, IntegralType)
    ]
    entries = (
        unpivot_categories(rows, columns)
        .groupBy("column_name", "value")
        .agg(count("*").alias("row_count"))
    )
    numeric_value = when(
        col("column_name").isin(integer_columns), col("value").cast("bigint")
    )
    ranked = rank_by_sorting(
        entries.withColumn("number", numeric_value), "column_name", ["number", "value"]
    )
    return ranked.selectExpr(
        "column_name", "value", "int(row_position - 1) AS code", "row_count"
    )


def get_vocabulary_sizes(
    vocabularies: DataFrame, columns: Sequence[str]
) -> dict[str, int]:
    """Return the number of vocabulary entries for each column."""
    sizes = dict(vocabularies.groupBy("column_name").count().collect())
    return {name: sizes.get(name, 0) for name in columns}


def get_broadcastable_columns(
    entries: DataFrame, columns: Sequence[str], max_entries: int
) -> list[str]:
    """Return the columns with at most ``max_entries`` entries, or an empty list if broadcasting is disabled.

    Spark only knows the size of the whole table, so the entries are counted per column.
    """
    if not is_broadcast_enabled(entries.sparkSession):
        return []
    sizes = get_vocabulary_sizes(
        entries.filter(col("column_name").isin(*columns)), columns
    )
    return [name for name, size in sizes.items() if size <= max_entries]


def with_vocabulary_fields(
    rows: DataFrame, vocabularies: DataFrame, columns: Sequence[str], *fields: str
) -> DataFrame:
    """Add ``X_<field>`` from the vocabulary entry of each column X; null where the value has no entry.

    The rows are shuffled only for a column that has too many entries to broadcast.
    """
    broadcast_columns = get_broadcastable_columns(
        vocabularies, columns, MAX_BROADCAST_ENTRIES
    )
    for name in columns:
        entries = vocabularies.filter(f"column_name = '{name}'")
        entries = entries.selectExpr(
            "value AS _value", *(f"{field} AS {name}_{field}" for field in fields)
        )
        entries = broadcast(entries) if name in broadcast_columns else entries
        rows = rows.join(entries, expr(f"string({name}) = _value"), "left").drop(
            "_value"
        )
    return rows


def encode(
    rows: DataFrame,
    vocabularies: DataFrame,
    columns: Sequence[str],
    *,
    strict: bool = False,
) -> DataFrame:
    """Add ``X_code`` for each column X, and ``unseen_count``, the number of null or out-of-vocabulary values per row.

    These values get a reserved code equal to the vocabulary size. With ``strict``, they raise
    ``ValidationError`` instead.
    """
    unseen_count = expr(" + ".join(f"int({name}_code IS NULL)" for name in columns))
    encoded = with_vocabulary_fields(rows, vocabularies, columns, "code").withColumn(
        "unseen_count", unseen_count
    )
    if strict:
        require_none(
            encoded.filter("unseen_count > 0").select(*columns),
            "rows hold values outside the vocabularies",
        )
    return encoded.fillna(
        {
            f"{name}_code": size
            for name, size in get_vocabulary_sizes(vocabularies, columns).items()
        }
    )


def embedding_width(cardinality: str) -> Column:
    """Return the embedding dimension for a categorical column with the given cardinality."""
    return expr(
        f"int(least({_WIDTH_LIMIT}, greatest(1, floor(pow({cardinality}, {_WIDTH_EXPONENT}D)))) + 1)"
    )


def estimate_distinct_counts(
    rows: DataFrame, column_groups: dict[str, Sequence[str]]
) -> DataFrame:
    """Estimate the distinct non-null values of each named column group, per month and overall (``ym = 'all'``)."""
    # Values are hashed first, because a sketch takes one column and ignores empty strings.
    hash_exprs = {
        name: f"if({' OR '.join(f'{column} IS NULL' for column in columns)}, NULL, xxhash64({', '.join(columns)}))"
        for name, columns in column_groups.items()
    }
    monthly = rows.groupBy(year_month().alias("ym")).agg(
        *(
            expr(f"hll_sketch_agg({hash_sql}, {_SKETCH_BITS}) AS {name}")
            for name, hash_sql in hash_exprs.items()
        )
    )
    overall = monthly.selectExpr(
        "'all' AS ym", *(f"hll_union_agg({name}) AS {name}" for name in column_groups)
    )
    return (
        monthly.unionByName(overall)
        .unpivot("ym", list(column_groups), "column_name", "sketch")
        .selectExpr("column_name", "ym", "hll_sketch_estimate(sketch) AS approx_count")
    )
