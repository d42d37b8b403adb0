"""Spark ML ``Pipeline`` stages that transform prepared rows into model inputs.

The stages only build SQL expressions and joins, so a pipeline runs entirely in the JVM and also supports streaming.
Fitted state (ranges, codes, lifts or embeddings) is held in a lookup table that is saved, bucketed by key, inside
the pipeline's folder. Unlike with MLlib's scaler and indexer, it is never collected, so it scales to large catalogues.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, concat, expr, lit
from pyspark.sql.types import StructType

from shelfcast import features, keys
from shelfcast.functions.calendar import date_features
from shelfcast.functions.vectors import sparse_vector
from shelfcast.models.lifts import with_lifts
from shelfcast.operators import scaling, vocabulary
from shelfcast.operators.joins import prefilter_by_keys, should_prefilter
from shelfcast.sources import files
from shelfcast.sources.buckets import BucketedTable
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import conform_to_schema

SCALED_SIGNALS = tuple(
    name
    for name in features.NUMERIC_INPUTS
    if name in features.SCALED_COLUMNS
    and not name.startswith(("all_sales_count", "till_count", "sell_ratio"))
)
"""Scaled inputs that are not derived from sales. The range of a sales-derived input would leak the target."""


class _StageWriter(DefaultParamsWriter):
    """Writes MLlib's format directly. The default writer would launch a job with Python workers for one line."""

    def saveImpl(self, path: str) -> None:
        spark, stage = self.sparkSession, self.instance
        if isinstance(stage, TableStage):
            BucketedTable(spark, f"{path}/table", stage.table.schema, stage.key).write(
                stage.table
            )
            files.write_json(
                spark, f"{path}/schema.json", stage.table.schema.jsonValue()
            )
        files.write_bytes(
            spark,
            f"{path}/metadata/part-00000",
            self._get_metadata_to_save(stage, spark).encode(),
        )


class Stage(HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for pipeline stages that take input columns and can be saved and loaded."""

    def __init__(self, columns: Sequence[str] = ()):
        super().__init__()
        self._set(inputCols=list(columns))

    def write(self) -> _StageWriter:
        return _StageWriter(self)


class _TableStageReader(DefaultParamsReader):
    def load(self, path: str) -> TableStage:
        spark, stage = self.sparkSession, super().load(path)
        schema = StructType.fromJson(files.read_json(spark, f"{path}/schema.json"))
        stage.stored = BucketedTable(spark, f"{path}/table", schema, stage.key)
        stage.table = stage.stored.read()
        return stage


class TableStage(Stage):
    """A stage that joins a lookup ``table`` on ``key``. After loading, ``stored`` is the backing bucketed table."""

    key = ("column_name", "value")

    def __init__(self, columns: Sequence[str] = (), table: DataFrame | None = None):
        super().__init__(columns)
        self.table = table
        self.stored: BucketedTable | None = None

    @classmethod
    def read(cls) -> _TableStageReader:
        return _TableStageReader(cls)

    def _keys_of(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Return the lookup keys of ``rows`` and the maximum number of keys per row."""
        return vocabulary.unpivot_categories(rows, self.getInputCols()), len(
            self.getInputCols()
        )

    def narrowed_to(self, rows: DataFrame, row_count: int) -> TableStage:
        """Prefilter the lookup table to the keys in a small DataFrame. A loaded stage reads only their buckets."""
        keys_df, keys_per_row = self._keys_of(rows)
        if not should_prefilter(row_count * keys_per_row):
            return self
        keys_df = conform_to_schema(keys_df, self.table.select(*self.key).schema)
        stage = self.copy()
        lookup_df = self.stored.buckets_of(keys_df) if self.stored else self.table
        stage.table = prefilter_by_keys(
            lookup_df, keys_df, self.key, row_count * keys_per_row
        )
        return stage


class SeriesScaler(Stage, Estimator):
    """Fits the min-max range of each input column per shop and product."""

    def _fit(self, rows: DataFrame) -> SeriesScalerModel:
        columns = self.getInputCols()
        return SeriesScalerModel(
            columns, materialize(scaling.fit_ranges(rows, columns), "ranges")
        )


class SeriesScalerModel(TableStage, Model):
    """Min-max scales each input column and clips it to [0, 1]. Defaults to 0.5 when there is no range."""

    key = keys.SHOP_PRODUCT_KEY

    def _keys_of(self, rows: DataFrame) -> tuple[DataFrame, int]:
        return rows, 1

    def _transform(self, rows: DataFrame) -> DataFrame:
        columns = self.getInputCols()
        scaled_columns = {
            name: expr(
                f"least(greatest(coalesce({scaling.min_max_scale_sql(name)}, 0.5D), 0D), 1D)"
            )
            for name in columns
        }
        return (
            scaling.with_ranges(rows, self.table, columns)
            .withColumns(scaled_columns)
            .select(*rows.columns)
        )


class CategoryIndexer(Stage, Estimator):
    """Builds a vocabulary for each input column."""

    def _fit(self, rows: DataFrame) -> CategoryIndexerModel:
        columns = self.getInputCols()
        return CategoryIndexerModel.of(
            materialize(vocabulary.build_vocabularies(rows, columns), "codes"), columns
        )


class CategoryIndexerModel(TableStage, Model):
    """Adds ``X_code`` for each column X. Null and unseen values get the code after the last known one.

    As with MLlib's indexer, the output columns carry nominal attribute metadata with their number of codes.
    """

    sizes = Param(
        Params._dummy(),
        "sizes",
        "the number of known values of each column",
        TypeConverters.toListInt,
    )

    @classmethod
    def of(
        cls, vocabularies: DataFrame, columns: Sequence[str]
    ) -> CategoryIndexerModel:
        """Create the stage from existing vocabularies."""
        return cls(columns, vocabularies)._set(
            sizes=list(vocabulary.get_vocabulary_sizes(vocabularies, columns).values())
        )

    def value_counts(self) -> dict[str, int]:
        """Return the vocabulary size of each column."""
        return dict(zip(self.getInputCols(), self.getOrDefault(self.sizes)))

    def _transform(self, rows: DataFrame) -> DataFrame:
        code_columns = []
        for name, size in self.value_counts().items():
            metadata = {"ml_attr": {"type": "nominal", "num_vals": size + 1}}
            code_columns.append(
                coalesce(f"{name}_code", lit(size)).alias(
                    f"{name}_code", metadata=metadata
                )
            )
        return vocabulary.with_vocabulary_fields(
            rows, self.table, self.getInputCols(), "code"
        ).select(*rows.columns, *code_columns)


class NumericAssembler(Stage, Transformer):
    """Adds the array ``numbers``: the asinh of each input column or date feature, with nulls filled with 0.

    The transform is monotonic, nearly linear for small values and logarithmic for large ones.
    """

    def _transform(self, rows: DataFrame) -> DataFrame:
        inputs_sql = ", ".join(f"double({name})" for name in self.getInputCols())
        numbers = expr(
            f"transform(array({inputs_sql}), value -> coalesce(sign(value) * asinh(abs(value)), 0D))"
        )
        return rows.withColumns(date_features()).select(
            *rows.columns, numbers.alias("numbers")
        )


class CategoryLiftModel(TableStage, Model):
    """Appends the lift of each categorical input's value to ``numbers``, using a table from ``get_final_lifts``."""

    def _transform(self, rows: DataFrame) -> DataFrame:
        return with_lifts(rows, self.table, self.getInputCols())


class CategoryEmbeddingModel(TableStage, Model):
    """Adds ``X_embedding`` for each column X. Null and unseen values get a zero vector."""

    widths = Param(
        Params._dummy(),
        "widths",
        "the length of each column's vectors",
        TypeConverters.toListInt,
    )

    @classmethod
    def of(
        cls, embeddings: DataFrame, widths: Mapping[str, int]
    ) -> CategoryEmbeddingModel:
        """Create the stage from pretrained embeddings."""
        return cls(list(widths), embeddings)._set(widths=list(widths.values()))

    def _transform(self, rows: DataFrame) -> DataFrame:
        embedding_columns = {
            f"{name}_embedding": expr(
                f"coalesce({name}_embedding, array_repeat(0D, {width}))"
            )
            for name, width in zip(self.getInputCols(), self.getOrDefault(self.widths))
        }
        return vocabulary.with_vocabulary_fields(
            rows, self.table, self.getInputCols(), "embedding"
        ).withColumns(embedding_columns)


class DenseAssembler(Stage, Transformer):
    """Adds the dense ML vector ``features``: ``numbers`` followed by the code of each categorical input."""

    def _transform(self, rows: DataFrame) -> DataFrame:
        codes = array(
            *(col(f"{name}_code").cast("double") for name in self.getInputCols())
        )
        return rows.withColumn("features", array_to_vector(concat("numbers", codes)))


class OneHotAssembler(Stage, Transformer):
    """Adds the sparse ML vector ``features``: the one-hot encoded categorical inputs followed by ``numbers``.

    Each column occupies a contiguous index range, with the last index reserved for unseen values. Indices are neither
    shared nor named, so row size and schema size do not grow with the vocabulary.
    """

    def _transform(self, rows: DataFrame) -> DataFrame:
        one_hot_indices, offset = [], 0
        for name in self.getInputCols():
            one_hot_indices.append(f"{offset} + {name}_code")
            offset += rows.schema[f"{name}_code"].metadata["ml_attr"]["num_vals"]
        indices_sql = f"concat(array({', '.join(one_hot_indices)}), transform(numbers, (value, place) -> {offset} + place))"
        values_sql = f"concat(array_repeat(1D, {len(one_hot_indices)}), numbers)"
        return rows.withColumn(
            "features",
            sparse_vector(f"{offset} + size(numbers)", indices_sql, values_sql),
        )


class PositiveProbabilityExtractor(Stage, Transformer):
    """Adds ``X_predicted`` for the label X: the positive-class ``probability`` from the preceding classifier."""

    def _transform(self, rows: DataFrame) -> DataFrame:
        (label,) = self.getInputCols()
        return rows.withColumn(f"{label}_predicted", vector_to_array("probability")[1])
