"""Export of training sets in a framework-agnostic format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, expr, lit, struct

from shelfcast import keys
from shelfcast.features import CATEGORICAL_INPUTS, NUMERIC_INPUTS
from shelfcast.models.specs import ModelSpec
from shelfcast.operators.vocabulary import with_vocabulary_fields


def build_training_sets(
    normalized_df: DataFrame, vocabularies: DataFrame, specs: Sequence[ModelSpec]
) -> DataFrame:
    """Return ``codes``, ``features`` and ``targets`` for each model and each normalized row matching its condition.

    Each row is encoded and assembled once, regardless of how many models use it.
    """
    model_structs = (
        struct(
            lit(spec.name).alias("name"),
            _to_double_array(spec.targets).alias("targets"),
            spec.applies().alias("applies"),
        )
        for spec in specs
    )
    assembled_df = with_vocabulary_fields(
        normalized_df, vocabularies, CATEGORICAL_INPUTS, "code"
    ).select(
        *keys.SERIES_DAY_KEY,
        array(*(f"{name}_code" for name in CATEGORICAL_INPUTS)).alias("codes"),
        _to_double_array(NUMERIC_INPUTS).alias("features"),
        F.filter(array(*model_structs), lambda model: model["applies"]).alias("uses"),
    )
    return assembled_df.withColumn("use", explode("uses")).selectExpr(
        "use.name AS model_name",
        *keys.SERIES_DAY_KEY,
        "codes",
        "features",
        "use.targets",
    )


def _to_double_array(columns: Sequence[str]) -> Column:
    return expr(f"array({', '.join(f'double({name})' for name in columns)})")
