"""Join helpers for skewed keys and for inputs of very different sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    collect_set,
    expr,
    inline,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from shelfcast.session import is_broadcast_enabled
from shelfcast.sources.scratch import materialize

# Row limit for broadcasting a narrow table of short codes.
MAX_BROADCAST_ROWS = 1_000_000

# Maximum number of 8-byte key hashes to broadcast.
MAX_BROADCAST_KEYS = 2_000_000

# Keys per 64-bit Bloom filter word, which gives a false positive rate of about 1%.
_KEYS_PER_WORD = 4

DATE_BUCKET = "_stretch"
"""Column added by ``with_date_bucket``. Spark only tracks partitioning by date bucket while this column is present."""

DATE_BUCKET_DAYS = 32


def join_aggregate(
    rows: DataFrame,
    aggregated: DataFrame,
    key: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``aggregated``, the direct result of an aggregation to one row per key, onto ``rows``.

    Spark broadcasts the aggregate if it is small enough. Otherwise adaptive query execution (AQE) splits a
    skewed key across tasks, but only if both join inputs come directly from a shuffle. An aggregate on the
    join key is already partitioned by it, which would silently disable skew handling; rebalancing the
    aggregate, the smaller input, restores it.

    Set ``match_nulls`` to compare keys with null-safe equality.
    """
    aggregated = aggregated.hint("rebalance")
    if not match_nulls:
        return rows.join(aggregated, list(key), how)
    key_aliases = {name: f"_key_{name}" for name in key}
    join_condition = expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in key_aliases.items())
    )
    return rows.join(
        aggregated.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def fits_broadcast(codes: DataFrame) -> bool:
    """Return whether a narrow table of short codes can be broadcast to avoid shuffling the other side of a join."""
    return (
        is_broadcast_enabled(codes.sparkSession) and codes.count() <= MAX_BROADCAST_ROWS
    )


def date_bucket_sql(day: str = "oper_day") -> str:
    """Return SQL for the index of the 32-day bucket that contains a date."""
    return f"shiftright(unix_date({day}), 5)"


def day_in_bucket_sql(day: str = "oper_day") -> str:
    """Return SQL for a date's zero-based offset within its bucket."""
    return f"(unix_date({day}) & {DATE_BUCKET_DAYS - 1})"


def resolve_date_bucket_sql(rows: DataFrame, day: str = "oper_day") -> str:
    """Return SQL for the date bucket, reusing the ``DATE_BUCKET`` column if it exists."""
    return DATE_BUCKET if DATE_BUCKET in rows.columns else date_bucket_sql(day)


def with_date_bucket(rows: DataFrame) -> DataFrame:
    """Add ``DATE_BUCKET`` if it is missing. Rows with a null date go to a sentinel bucket."""
    if DATE_BUCKET in rows.columns:
        return rows
    return rows.withColumn(
        DATE_BUCKET, expr(f"coalesce({date_bucket_sql()}, {2**31 - 1})")
    )


def deduplicate_and_repartition(rows: DataFrame, *key: str) -> DataFrame:
    """Deduplicate rows and partition them by ``key``, so that a join or window on it needs no further shuffle.

    Rows are shuffled as one set per key, which drops duplicates map-side. Each key must have few distinct rows.
    """
    distinct_values = collect_set(
        struct(*(name for name in rows.columns if name not in key))
    )
    return (
        rows.groupBy(*key)
        .agg(distinct_values.alias("_rows"))
        .select(*key, inline("_rows"))
        .select(*rows.columns)
    )


def join_daily(
    rows: DataFrame, daily: DataFrame, key: Sequence[str], day: str = "oper_day"
) -> DataFrame:
    """Left join ``daily`` onto ``rows`` on ``day`` and ``key``, shuffling by date bucket instead of by day.

    Shuffling by day scatters each series across partitions. Consecutive rows repeat most of their values, so keeping
    them together compresses much better, both here and in downstream shuffles and files. The trade-off is that each
    row is compared with up to 32 rows of ``daily``. AQE can still broadcast ``daily`` or split a skewed key. A side
    that is already partitioned by ``key`` and ``DATE_BUCKET`` is not reshuffled.
    """
    key_aliases = {name: f"_key_{name}" for name in (day, *key)}
    conditions = [f"`{name}` = `{key_aliases[name]}`" for name in key]
    conditions += [
        f"{resolve_date_bucket_sql(rows, day)} = _key_stretch",
        f"datediff({day}, {key_aliases[day]}) = 0",
    ]
    aliased_daily = (
        daily.selectExpr("*", f"{resolve_date_bucket_sql(daily, day)} AS _key_stretch")
        .drop(DATE_BUCKET)
        .withColumnsRenamed(key_aliases)
    )
    output_cols = dict.fromkeys(
        (
            *key_aliases,
            *rows.columns,
            *(name for name in daily.columns if name != DATE_BUCKET),
        )
    )
    return rows.join(aliased_daily, expr(" AND ".join(conditions)), "left").selectExpr(
        *(f"`{name}`" for name in output_cols)
    )


def build_partition_lookups(
    rows: DataFrame, daily: DataFrame, key: Sequence[str], home: Sequence[str]
) -> DataFrame:
    """Build a ``_parcel`` lookup struct of ``daily`` values for each ``home``, ``key`` and date bucket in ``rows``.

    ``home`` is the partition key of the rows. Shuffling small lookups to those partitions is much cheaper than
    repartitioning the rows by the join key and back. ``daily`` must have at most one row per key and day.
    """
    lookup_key = (DATE_BUCKET, *key)
    value_cols = [name for name in daily.columns if name not in ("oper_day", *key)]
    daily_values = expr(
        f"sort_array(collect_list(struct(tinyint({day_in_bucket_sql()}) AS _day, {', '.join(value_cols)})))"
    )
    bucket_values = (
        with_date_bucket(daily).groupBy(*lookup_key).agg(daily_values.alias("_days"))
    )
    field_arrays = (col("_days")[name].alias(name) for name in ("_day", *value_cols))
    lookup = struct(struct(*lookup_key).alias("_address"), *field_arrays)
    required_keys = (
        with_date_bucket(rows).select(*dict.fromkeys((*lookup_key, *home))).distinct()
    )
    return join_aggregate(required_keys, bucket_values, lookup_key, "inner").select(
        *home, lookup.alias("_parcel")
    )


def get_lookup_value(key: Sequence[str], value_col: str) -> Column:
    """Look up ``value_col`` for a row's key and day, returning null if there is no match.

    The row must have the lookups for its partition key in ``_parcels`` and their keys in ``_addresses``.
    """
    lookup_key_sql = f"struct({date_bucket_sql()} AS {DATE_BUCKET}, {', '.join(key)})"
    lookup_sql = f"get(_parcels, int(array_position(_addresses, {lookup_key_sql})) - 1)"
    return expr(
        f"get({lookup_sql}.{value_col}, int(array_position({lookup_sql}._day, tinyint({day_in_bucket_sql()}))) - 1)"
    )


def bring_daily(
    rows: DataFrame,
    daily: DataFrame,
    key: Sequence[str],
    *,
    home: Sequence[str],
    listed: DataFrame,
) -> DataFrame:
    """Join like ``join_daily`` with at most one match per row, without reshuffling rows partitioned by ``home``.

    ``listed`` is a cheaper-to-read source of the same day, ``key`` and ``home`` values as ``rows``.
    The ``home`` columns must not contain nulls.
    """
    lookups = (
        build_partition_lookups(listed, daily, key, home)
        .groupBy(*home)
        .agg(collect_list("_parcel").alias("_parcels"))
    )
    lookups = lookups.withColumn("_addresses", col("_parcels._address"))
    value_exprs = {
        name: get_lookup_value(key, name)
        for name in daily.columns
        if name not in ("oper_day", *key)
    }
    return (
        rows.join(lookups, list(home), "left")
        .withColumns(value_exprs)
        .drop("_parcels", "_addresses")
    )


def should_prefilter(key_count: int) -> bool:
    """Return whether a join benefits from ``prefilter_by_keys``. Above the broadcast limit it only adds shuffles."""
    return key_count <= MAX_BROADCAST_KEYS


def prefilter_by_keys(
    table: DataFrame, rows: DataFrame, key: Sequence[str], row_count: int
) -> DataFrame:
    """Filter a large ``table`` to the keys in ``rows``, a small DataFrame of at most ``row_count`` rows.

    Up to ``MAX_BROADCAST_KEYS``, the filter runs in the table's scan stage, before any shuffle. Above that, it is
    a regular semi join. Keys are compared by hash, so a rare collision also keeps all rows of another key.
    """
    key_hashes = rows.select(xxhash64(*key).alias("_wanted"))
    key_hashes = (
        broadcast(key_hashes)
        if row_count <= MAX_BROADCAST_KEYS
        else key_hashes.distinct().hint("rebalance")
    )
    return table.join(key_hashes, xxhash64(*key) == col("_wanted"), "left_semi")


def split_by_bloom_filter(
    rows: DataFrame, table: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without a shuffle, into those whose key may be in ``table`` and those whose key is definitely not.

    Only a Bloom filter of the keys is broadcast. Its size is capped, so the false positive rate rises with very
    many keys. The key columns must have the same types on both sides.
    """
    if not is_broadcast_enabled(rows.sparkSession):
        return rows, rows.filter("false")
    key_hash = xxhash64(*key).alias("_hash")
    table_hashes = materialize(table.select(key_hash), "keys")
    n_words = min(table_hashes.count() // _KEYS_PER_WORD + 1, MAX_BROADCAST_ROWS)
    word_index = pmod(shiftright("_hash", 18), lit(n_words))
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (0, 6, 12)
    )
    bloom_filter = table_hashes.groupBy(word_index.alias("_word")).agg(
        expr(f"bit_or({bitmask_sql}) AS _bits")
    )
    probed = rows.select("*", key_hash).join(
        broadcast(bloom_filter), word_index == col("_word"), "left"
    )
    might_match = expr(f"(({bitmask_sql}) & ~coalesce(_bits, 0L)) = 0")
    return tuple(
        probed.filter(condition).drop("_hash", "_word", "_bits")
        for condition in (might_match, ~might_match)
    )
