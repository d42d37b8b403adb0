"""Default date ranges and random seed for jobs."""

from shelfcast.periods import Period

DEFAULT_YEAR = Period.months("2024-01", "2024-12")
"""The trading year being analyzed."""

SALES_PERIOD = Period(start=DEFAULT_YEAR.start)
"""POS data is included from the start of the year, with no end date so that late-arriving data is kept."""

TRAINING_PERIOD = Period.months("2024-02", "2024-03")
"""The months used for training. January is only a warm-up period for lags and moving averages."""

HOLDOUT = Period.months("2024-04")
"""The month used for model evaluation."""

SEED = 42
