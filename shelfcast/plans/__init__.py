"""Predefined queries. Each takes a SparkSession and a directory of raw tables, and returns a DataFrame.

Queries start from the raw tables and do not depend on earlier runs. Those that persist data write to a
scratch warehouse and return what they read back. ``sql/`` has DuckDB SQL equivalents of the exact queries.
"""
