"""Key columns of the retail data.

A product has two codes: ``goods_code`` is the code scanned at the POS, and ``goods_code_1c`` is the
catalogue code. They do not map one to one. History is tracked per POS code, while prices are imputed
and features scaled per catalogue code.
"""

SERIES_KEY = ("shop", "goods_code")
"""Identifies a time series. A series has at most one row per day, so the date range bounds any window partition."""

SHOP_PRODUCT_KEY = ("shop", "goods_code_1c")
"""Identifies a product in a shop, across all its POS codes."""

SERIES_DAY_KEY = ("oper_day", *SERIES_KEY)
"""Unique key of the stock panel."""

SHOP_PRODUCT_DAY_KEY = ("oper_day", *SHOP_PRODUCT_KEY)
"""Unique key of the daily sales table."""
