"""Feature definitions: derived columns, scaled columns, and model inputs and targets."""

# The search-interest service accepts at most five keywords per request.
WORD_SCORE_COLUMNS = ("score_0", "score_1", "score_2", "score_3", "score_4")

# Moving averages and growth rates of these columns include the current day. Those of sales end at the previous row.
KNOWN_FUTURE_COLUMNS = ("price", "currency_rate")

# These columns come from a division, so their lags are rounded. All others have at most three decimal places.
RATIO_FEATURES = ("returns_rate", "sell_ratio", "average_trend", "trend_growth_rate")

# Window sizes and lag offsets per source column, measured in rows of a series.
MOVING_AVERAGES = {
    "till_count": (7, 30),
    "all_sales_count": (7, 30),
    "price": (7, 30),
    "currency_rate": (7,),
}
LAGS = {
    "till_count": (1, 7),
    "all_sales_count": (1, 7),
    "price": (1, 7),
    "currency_rate": (1,),
    "returns_rate": (1,),
    "sell_ratio": (1,),
    "sold_out": (1,),
    "average_trend": (1,),
    "trend_growth_rate": (1,),
}
GROWTH_RATES = {"all_sales_count": (1, 7), "till_count": (1, 7), "price": (7,)}

# Maximum lookback of these features.
HISTORY_ROWS = 30


def _feature_names(kind: str, spans: dict[str, tuple[int, ...]]) -> tuple[str, ...]:
    return tuple(
        f"{column}_{kind}_{span}" for column in spans for span in spans[column]
    )


SERIES_FEATURES = (
    *_feature_names("ma", MOVING_AVERAGES),
    *_feature_names("lag", LAGS),
    *_feature_names("growth_rate", GROWTH_RATES),
)

DATE_FEATURES = (
    "day",
    "month_sin",
    "month_cos",
    "day_of_week_sin",
    "day_of_week_cos",
    "day_of_month_sin",
    "day_of_month_cos",
)

# The 36 columns that are min-max scaled per shop and product.
SCALED_COLUMNS = (
    "price",
    "avg_price",
    "category_avg_price",
    "price_level",
    "all_sales_count",
    "all_sales_amount",
    "till_count",
    "amount",
    "discount_value",
    "action_amount",
    "action_count",
    "action_avg_price",
    "currency_rate",
    "temperature",
    "prcp",
    "sell_ratio",
    "average_trend",
    "day_inflation",
    "till_count_ma_7",
    "till_count_ma_30",
    "all_sales_count_ma_7",
    "all_sales_count_ma_30",
    "price_ma_7",
    "price_ma_30",
    "currency_rate_ma_7",
    "till_count_lag_1",
    "till_count_lag_7",
    "all_sales_count_lag_1",
    "all_sales_count_lag_7",
    "price_lag_1",
    "price_lag_7",
    "currency_rate_lag_1",
    "average_trend_lag_1",
    "till_count_growth_rate_1",
    "till_count_growth_rate_7",
    "price_growth_rate_7",
)

DROPPED_AFTER_SCALING = (
    "year",
    "day_of_month",
    "day_of_week",
    "currency_rate",
    "stock",
)

# Model inputs: 6 categorical and 42 numeric features, in feature vector order.
STOCK_CATEGORIES = ("shop", "goods_code_1c", "subgroup", "goods_group", "category")
CATEGORICAL_INPUTS = (*STOCK_CATEGORIES, "action_type")
NUMERIC_INPUTS = (
    "price",
    "temperature",
    "prcp",
    "holiday",
    "pre_holiday",
    "is_working_day",
    "weekend",
    "category_avg_price",
    "price_level",
    "is_new",
    "all_sales_count_ma_30",
    "all_sales_count_ma_7",
    "till_count_ma_7",
    "till_count_ma_30",
    "price_ma_7",
    "price_ma_30",
    "currency_rate_ma_7",
    "all_sales_count_lag_1",
    "all_sales_count_lag_7",
    "returns_rate_lag_1",
    "sell_ratio_lag_1",
    "sold_out_lag_1",
    "average_trend_lag_1",
    "trend_growth_rate_lag_1",
    "all_sales_count_growth_rate_1",
    "all_sales_count_growth_rate_7",
    "price_growth_rate_7",
    "day_inflation",
    "till_count_lag_1",
    "till_count_lag_7",
    "price_lag_1",
    "price_lag_7",
    "currency_rate_lag_1",
    "till_count_growth_rate_1",
    "till_count_growth_rate_7",
    *DATE_FEATURES,
)

# Model targets: whether a product sells, and units sold across all channels, at the POS, and on promotion.
COUNT_TARGETS = ("all_sales_count", "till_count", "action_count")
TARGETS = ("is_sell", *COUNT_TARGETS)
