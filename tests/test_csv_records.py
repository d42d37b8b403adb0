"""Tests that parsing large CSV files in parallel gives the same rows and errors as Spark's single-task reader."""

import csv
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from shelfcast.session import changed_settings
from shelfcast.sources import schemas
from shelfcast.sources.csv_files import read_csv
from shelfcast.sources.csv_records import split_records
from tests.compare import assert_same_rows
from tests.rows import values

CSV_SCHEMA = schemas.schema(id=schemas.BIGINT, name=schemas.STRING, note=schemas.STRING)
HEADER = "name,id,note"
FILLER_LINES = "".join(f"plain,{n},\n" for n in range(100, 140))


def use_small_splits(spark, split_bytes=200):
    settings = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return changed_settings(spark, settings)


@pytest.mark.parametrize("line_end, encoding", [("\n", "utf-8"), ("\r\n", "utf-8-sig")])
def test_parses_quoted_line_breaks_across_splits(spark, tmp_path, line_end, encoding):
    rng, fragments = random.Random(0), [
        "a",
        "Ә",
        " ",
        ",",
        '"',
        '"',
        "\n",
        "\n",
        "\r\n",
        "\\",
        "#",
        "1,2,3",
    ]

    def generate_field():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    rows = [
        ("first", 0, "row"),
        *((generate_field(), n, generate_field()) for n in range(1, 300)),
        ("x,7,y\n" * 200, 300, HEADER),
    ]
    for filename, file_rows in (("a.csv", rows[:1]), ("b.csv", rows)):
        with open(tmp_path / filename, "w", newline="", encoding=encoding) as file:
            csv.writer(file, lineterminator=line_end).writerows(
                [HEADER.split(","), *file_rows[:50], [], *file_rows[50:]]
            )
    expected = read_csv(spark, str(tmp_path), CSV_SCHEMA).toArrow()
    with use_small_splits(spark):
        actual_df = read_csv(spark, str(tmp_path), CSV_SCHEMA)
        assert not any(path.endswith(".csv") for path in actual_df.inputFiles())
        assert actual_df.select(spark_partition_id()).distinct().count() > 4
        assert_same_rows(actual_df, expected)
    assert expected.num_rows == len(rows) + 1


@pytest.mark.parametrize(
    "line",
    ['5" nail,1,\n7" nail,2,\n', '"a"b,1,\n', "a,1,b\rc\n", 'a,1,"never closed\n'],
)
def test_irregular_quoting_falls_back_to_spark_reader(spark, tmp_path, caplog, line):
    def read_rows_or_error_type():
        try:
            return values(read_csv(spark, path, CSV_SCHEMA), *CSV_SCHEMA.names)
        except Exception as error:
            return type(error)

    path = str(tmp_path / "data.csv")
    (tmp_path / "data.csv").write_bytes(f"{HEADER}\n{FILLER_LINES}{line}".encode())
    expected = read_rows_or_error_type()
    with use_small_splits(spark):
        assert split_records(spark, path, HEADER) is None
        assert (
            read_rows_or_error_type() == expected
            and "parsed by one task" in caplog.text
        )


@pytest.mark.parametrize(
    "content, error",
    [
        (f'{HEADER}\n"two\nlines",1.5,\n', "does not fit"),
        (f"{HEADER}\na,1\n", "MALFORMED_RECORD"),
        (f'{HEADER}\n"two\nlines",1,b,c\n', "MALFORMED_RECORD"),
        ("note,id,name\n", "header does not conform"),
    ],
)
def test_malformed_file_raises_same_error_in_single_task_and_parallel_reads(
    spark, tmp_path, content, error
):
    (tmp_path / "a.csv").write_text(f"{HEADER}\n{FILLER_LINES}")
    (tmp_path / "b.csv").write_text(content + FILLER_LINES)
    for split_bytes in (200, 1 << 20):
        with use_small_splits(spark, split_bytes), pytest.raises(
            Exception, match=error
        ):
            read_csv(spark, str(tmp_path), CSV_SCHEMA).collect()
