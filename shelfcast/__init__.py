"""Retail demand forecasting on Spark: from point-of-sale (POS) receipts and stock exports to daily predictions."""

__version__ = "0.1.0"
