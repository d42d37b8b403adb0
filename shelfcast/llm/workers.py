"""Helpers for running this package's Python code on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from shelfcast.llm.strings import StringBuffer, batch_ranges, lengths_to_offsets
from shelfcast.shipping import ship_package

# Bytes of text processed at a time. A task's working memory is a small multiple of this, or of its longest text.
CHUNK_BYTES = 4 << 20


def to_utf8_bytes(column: str) -> Column:
    """Convert a text column to valid UTF-8 bytes. Nulls become empty and invalid sequences become U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).cast("binary")


def map_texts(
    spark: SparkSession, func: Callable[[StringBuffer], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF. It receives chunks of whole texts and returns one value per text."""
    ship_package(spark)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in StringBuffer.of(texts).chunks(CHUNK_BYTES)]
        )

    return arrow_udf(apply, result_type)(to_utf8_bytes("text"))


def iter_chunks(
    partition: Iterable[pa.RecordBatch], column: str, size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's rows in order, in chunks of at most ``size`` bytes or list items of ``column``.

    A row that exceeds the limit gets its own chunk.
    """
    for batch in partition:
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(batch[column].type)
            else pc.binary_length
        )
        for start, end in batch_ranges(
            lengths_to_offsets(length_fn(batch[column]).fill_null(0).to_numpy()), size
        ):
            yield batch.slice(start, end - start)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
