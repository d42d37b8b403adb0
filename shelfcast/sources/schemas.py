"""Schemas of the raw tables and the job output tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from shelfcast import features

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
WALL_CLOCK = TimestampNTZType()
MONEY = DecimalType(14, 2)
PRICE = DecimalType(12, 2)
QUANTITY = DecimalType(12, 3)


def schema(*field_groups: Iterable[StructField], **columns: DataType) -> StructType:
    """Build a schema from the fields in ``field_groups``, followed by ``columns``."""
    base_fields = [field for group in field_groups for field in group]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def fields_of_type(data_type: DataType, *names: str) -> list[StructField]:
    """Create a field of the given type for each name."""
    return [StructField(name, data_type) for name in names]


def select_fields(source: StructType, *names: str) -> StructType:
    """Select the named fields from a schema, in the given order."""
    return StructType([source[name] for name in names])


PURCHASES = schema(
    uid_purchase=STRING,
    oper_day=WALL_CLOCK,
    shop_number=BIGINT,
    shift_number=BIGINT,
    cash_number=BIGINT,
    purchase_number=BIGINT,
    amount=MONEY,
)
POSITIONS = schema(
    uid_purchase=STRING,
    position_order=BIGINT,
    goods_code=STRING,
    quantity=QUANTITY,
    amount=MONEY,
    unit_cost=MONEY,
    discount_value=MONEY,
    date_commit=WALL_CLOCK,
)
SHOPS = schema(shop_number=BIGINT, shop=BIGINT)
GOODS = schema(goods_code=STRING, goods_code_1c=STRING)
LOY_TRANSACTIONS = schema(
    iddisc=BIGINT,
    shop_number=BIGINT,
    cash_number=BIGINT,
    shift_number=BIGINT,
    purchase_number=BIGINT,
    transaction_time=WALL_CLOCK,
)
LOY_DISCOUNT_POSITION = schema(
    transaction_id=BIGINT, shop_number=BIGINT, position_order=BIGINT, action_type=STRING
)

_STOCK_ITEM_FIELDS = schema(
    oper_day=DATE,
    shop=BIGINT,
    goods_code_1c=STRING,
    goods_code=STRING,
    subgroup=STRING,
    goods_group=STRING,
    category=STRING,
)
LEFTOVERS = schema(
    _STOCK_ITEM_FIELDS,
    price=PRICE,
    stock=QUANTITY,
    all_sales_count=QUANTITY,
    all_returns_count=QUANTITY,
    all_sales_amount=MONEY,
)
NEW_ITEMS = schema(oper_day=DATE, shop=BIGINT, goods_code_1c=STRING, is_new=INT)
DAY_SHEETS = schema(
    row_no=BIGINT,
    sheet=STRING,
    date_text=STRING,
    usd=DecimalType(10, 2),
    tavg=DecimalType(5, 1),
    prcp=DecimalType(5, 1),
    holiday=INT,
    pre_holiday=INT,
    rescheduled_working_day=INT,
)
KEYWORD_GROUPS = schema(subgroup=STRING, keywords=STRING)
TREND_RESPONSES = schema(
    keywords=STRING,
    window_start=DATE,
    trend_date=DATE,
    keyword=STRING,
    score=INT,
    is_partial=BOOLEAN,
)
PROMO_PLAN = schema(
    oper_day=DATE, shop=BIGINT, goods_code_1c=STRING, action_type=STRING
)
DAY_OUTLOOK = schema(
    schema(issued_day=DATE, oper_day=DATE),
    select_fields(
        DAY_SHEETS, "tavg", "prcp", "holiday", "pre_holiday", "rescheduled_working_day"
    ),
)

POS_TABLES = {
    "purchases": PURCHASES,
    "positions": POSITIONS,
    "shops": SHOPS,
    "goods": GOODS,
    "loy_transactions": LOY_TRANSACTIONS,
    "loy_discount_position": LOY_DISCOUNT_POSITION,
}
RAW_TABLES = {
    **POS_TABLES,
    "leftovers": LEFTOVERS,
    "new_items": NEW_ITEMS,
    "day_sheets": DAY_SHEETS,
    "keyword_groups": KEYWORD_GROUPS,
    "trend_responses": TREND_RESPONSES,
    "promo_plan": PROMO_PLAN,
    "day_outlook": DAY_OUTLOOK,
}

_SALES_METRIC_FIELDS = schema(
    avg_price=DOUBLE,
    till_count=DOUBLE,
    action_type=STRING,
    amount=DOUBLE,
    discount_value=DOUBLE,
    action_amount=DOUBLE,
    action_count=DOUBLE,
    action_avg_price=DOUBLE,
)
DAILY_SALES = schema(
    schema(oper_day=DATE, shop=BIGINT, goods_code_1c=STRING), _SALES_METRIC_FIELDS
)

_TREND_METRIC_FIELDS = fields_of_type(DOUBLE, "average_trend", "trend_growth_rate")
TREND_HISTORY = schema(
    schema(keywords=STRING, trend_date=DATE),
    _TREND_METRIC_FIELDS,
    fields_of_type(DOUBLE, *features.WORD_SCORE_COLUMNS),
)
SUBGROUP_TRENDS = schema(
    schema(subgroup=STRING, keywords=STRING, oper_day=DATE), _TREND_METRIC_FIELDS
)

CLEAN_SHEETS = schema(
    schema(sheet=STRING, sheet_day=DATE),
    fields_of_type(DOUBLE, "usd", "tavg", "prcp"),
    fields_of_type(INT, "holiday", "pre_holiday", "rescheduled_working_day"),
    times_given=BIGINT,
)

ENRICHED = schema(
    _STOCK_ITEM_FIELDS,
    fields_of_type(
        DOUBLE,
        "price",
        "stock",
        "all_sales_count",
        "all_returns_count",
        "all_sales_amount",
    ),
    fields_of_type(INT, "year", "month", "day_of_month", "day_of_week"),
    schema(category_avg_price=DOUBLE, price_level=DOUBLE),
    schema(is_sell=INT, sell_ratio=DOUBLE, sold_out=INT, returns_rate=DOUBLE),
    fields_of_type(DOUBLE, "currency_rate", "temperature", "prcp"),
    fields_of_type(
        INT, "holiday", "pre_holiday", "is_working_day", "weekend", "is_new"
    ),
    _TREND_METRIC_FIELDS,
    _SALES_METRIC_FIELDS,
)
BASKETS = schema(
    oper_day=DATE, shop=BIGINT, subgroup=STRING, basket_rows=BIGINT, basket_price=DOUBLE
)
PREPARED = schema(
    ENRICHED, fields_of_type(DOUBLE, *features.SERIES_FEATURES), day_inflation=DOUBLE
)
NORMALIZED = schema(
    (field for field in PREPARED if field.name not in features.DROPPED_AFTER_SCALING),
    fields_of_type(DOUBLE, *features.DATE_FEATURES),
)
RANGES = schema(
    schema(shop=BIGINT, goods_code_1c=STRING),
    fields_of_type(
        DOUBLE,
        *(
            f"{name}_{bound}"
            for name in features.SCALED_COLUMNS
            for bound in ("min", "max")
        ),
    ),
)
VOCABULARIES = schema(column_name=STRING, value=STRING, code=INT, row_count=BIGINT)
EMBEDDINGS = schema(VOCABULARIES, embedding=ArrayType(DOUBLE))
CATEGORY_VECTORS = schema(
    column_name=STRING,
    value=STRING,
    known_on=DATE,
    row_count=BIGINT,
    vector=ArrayType(FloatType()),
)

_ROW_KEY_FIELDS = schema(oper_day=DATE, shop=BIGINT, goods_code=STRING)
_PREDICTION_FIELDS = fields_of_type(
    DOUBLE, *(f"{target}_predicted" for target in features.TARGETS)
)
SCORES = schema(_ROW_KEY_FIELDS, _PREDICTION_FIELDS)
PREDICTIONS = schema(
    _ROW_KEY_FIELDS, schema(is_sell=INT, all_sales_count=DOUBLE), _PREDICTION_FIELDS
)
MODEL_SCORES = schema(
    schema(model_name=STRING, target=STRING),
    _ROW_KEY_FIELDS,
    actual=DOUBLE,
    predicted=DOUBLE,
)
PROMOTION_FORECASTS = schema(
    _ROW_KEY_FIELDS,
    schema(action_type=STRING, all_sales_count=DOUBLE),
    _PREDICTION_FIELDS,
    fields_of_type(DOUBLE, "is_sell_unpromoted", "all_sales_count_unpromoted"),
)
PLANNED_FORECASTS = schema(
    schema(origin_day=DATE, days_ahead=INT),
    _ROW_KEY_FIELDS,
    schema(last_day=DATE, is_active=BOOLEAN, action_type=STRING),
    _PREDICTION_FIELDS,
    fields_of_type(DOUBLE, "ma_7", "ma_30"),
)
SMOOTHING_MODELS = schema(
    schema(shop=BIGINT, goods_code=STRING, last_day=DATE, method=STRING),
    fields_of_type(DOUBLE, "alpha", "beta", "fit_mse", "test_mse", "next_units"),
)
