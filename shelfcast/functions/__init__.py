"""Row-level column functions. They take column names and return native Spark expressions, with no Python UDFs."""
