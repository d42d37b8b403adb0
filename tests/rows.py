"""Helpers for building small raw test tables and inspecting job output. All values are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shelfcast.sources.schemas import RAW_TABLES
from shelfcast.sources.tables import RawTables

NOON = datetime(2024, 1, 10, 12)

_RECEIPT_KEY_DEFAULTS = {
    "shop_number": 100,
    "shift_number": 1,
    "cash_number": 1,
    "purchase_number": 1,
}
_DEFAULTS = {
    "purchases": {
        "uid_purchase": "r1",
        "oper_day": NOON,
        "amount": 100,
        **_RECEIPT_KEY_DEFAULTS,
    },
    "positions": {
        "uid_purchase": "r1",
        "position_order": 1,
        "goods_code": "001",
        "quantity": 1,
        "amount": 100,
        "date_commit": NOON,
    },
    "shops": {"shop_number": 100, "shop": 1},
    "goods": {"goods_code": "001", "goods_code_1c": "P1"},
    "loy_transactions": {
        "iddisc": 1,
        "transaction_time": NOON,
        **_RECEIPT_KEY_DEFAULTS,
    },
    "loy_discount_position": {
        "transaction_id": 1,
        "shop_number": 100,
        "position_order": 1,
    },
    "leftovers": {
        "oper_day": date(2024, 1, 1),
        "shop": 1,
        "goods_code_1c": "P1",
        "goods_code": "001",
        "subgroup": "tea",
        "goods_group": "drinks",
        "category": "food",
        "price": 10,
        "stock": 20,
        "all_sales_count": 1,
        "all_returns_count": 0,
        "all_sales_amount": 10,
    },
    "new_items": {
        "oper_day": date(2024, 1, 1),
        "shop": 1,
        "goods_code_1c": "P1",
        "is_new": 1,
    },
    "day_sheets": {"row_no": 1},
    "keyword_groups": {"subgroup": "tea", "keywords": "green, black"},
    "trend_responses": {
        "keywords": "green, black",
        "keyword": "green",
        "window_start": date(2024, 1, 1),
        "trend_date": date(2024, 1, 1),
    },
    "promo_plan": {
        "oper_day": date(2024, 1, 1),
        "shop": 1,
        "goods_code_1c": "P1",
        "action_type": "DISCOUNT",
    },
    "day_outlook": {"issued_day": date(2024, 1, 1), "oper_day": date(2024, 1, 2)},
}
DEFAULT_EXCHANGE_RATE = {"sheet": "currency", "date_text": "1.1.2024", "usd": 450}


def day(number: int) -> date:
    """Return the date ``number`` days after 1 January 2024."""
    return date(2024, 1, 1) + timedelta(days=number)


def make_stock_series(first_day: int = 0, **columns) -> list[dict]:
    """Build stock rows for consecutive days. A list supplies one value per day; any other value is repeated."""
    length = max(len(values) for values in columns.values() if isinstance(values, list))
    return [
        {
            "oper_day": day(first_day + n),
            **{k: v[n] if isinstance(v, list) else v for k, v in columns.items()},
        }
        for n in range(length)
    ]


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named raw table's schema, filling omitted columns with defaults."""
    schema = to_arrow_schema(RAW_TABLES[name])

    def cast_value(column: str, value):
        return (
            Decimal(str(value))
            if value is not None and pa.types.is_decimal(schema.field(column).type)
            else value
        )

    records = [
        {
            column: cast_value(column, value)
            for column, value in {**_DEFAULTS[name], **row}.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_raw_df(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame from ``rows`` with the named raw table's schema."""
    return spark.createDataFrame(make_arrow_table(name, rows), RAW_TABLES[name])


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all raw tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in RAW_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def make_raw_tables(
    spark: SparkSession, folder: Path, **tables: Iterable[Mapping]
) -> RawTables:
    """Write the tables and return them as ``RawTables``, defaulting to one shop, one product and one exchange rate."""
    return RawTables(
        spark,
        write_tables(
            folder,
            **{
                "shops": [{}],
                "goods": [{}],
                "day_sheets": [DEFAULT_EXCHANGE_RATE],
                **tables,
            },
        ),
    )


def values(
    rows: DataFrame,
    *columns: str,
    by: tuple[str, ...] = ("shop", "goods_code", "oper_day"),
) -> list:
    """Collect one column as a list of values, or several as a list of tuples.

    Results are sorted by the ``by`` columns present in ``rows``, then by ``columns``.
    """
    collected = (
        rows.orderBy(*(name for name in by if name in rows.columns), *columns)
        .select(*columns)
        .collect()
    )
    return [row[0] if len(columns) == 1 else tuple(row) for row in collected]


def read_data_files(folder: str | Path) -> dict[str, bytes]:
    """Return the contents of every data file under ``folder``, keyed by relative path."""
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in sorted(Path(folder).rglob("part-*"))
    }
