"""Parsing and normalization of POS codes, keyword lists and promotion types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, substring_index, when

from shelfcast.features import WORD_SCORE_COLUMNS


def base_code(code_col: str = "goods_code") -> Column:
    """Strip the pack suffix from a POS code: ``00123-6`` is a pack of ``00123``."""
    return substring_index(code_col, "-", 1)


def pack_size(code_col: str = "goods_code") -> Column:
    """Return the units per sold item: N for ``X-N``, 1 without a dash, and null for a malformed suffix."""
    code = col(code_col)
    size = when(
        code.rlike(r"\A[^-]*-[0-9]{1,4}\z"),
        substring_index(code_col, "-", -1).cast("int"),
    )
    return when(code.contains("-"), size).otherwise(1)


def parse_search_keywords(keywords_col: str = "keywords") -> Column:
    """Return the search keywords to query: the first five comma-separated values, with spaces trimmed."""
    return expr(
        f"transform(slice(split({keywords_col}, ','), 1, {len(WORD_SCORE_COLUMNS)}), piece -> trim(piece))"
    )


def normalize_promotion_type(action_type_col: str = "action_type") -> Column:
    """Normalize the promotion type, mapping every "no promotion" value (null, ``''``, ``'0'``) to ``''``."""
    return expr(f"coalesce(nullif({action_type_col}, '0'), '')")
