"""Tests that derived tables use the same compression codec as month-partitioned tables."""

from pathlib import Path

import pyarrow.parquet as pq

from shelfcast.sources.tables import ParquetTable


def test_derived_table_is_written_with_zstd(spark, tmp_path):
    df = spark.range(10, numPartitions=2)
    table = ParquetTable(spark, str(tmp_path / "table"), df.schema)
    table.replace(df)
    codecs = {
        pq.read_metadata(path).row_group(0).column(0).compression
        for path in Path(table.path).glob("part-*")
    }
    assert codecs == {"ZSTD"} and sorted(table.read().collect()) == df.collect()
