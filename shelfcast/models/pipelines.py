"""Scorers backed by a single Spark ML ``PipelineModel`` that maps prepared rows to predictions."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, struct

from shelfcast.features import CATEGORICAL_INPUTS, NUMERIC_INPUTS
from shelfcast.models.scorer import ScoringInputs, Scorer, TrainingSummary
from shelfcast.models.specs import ModelSpec, read_model_part
from shelfcast.models.stages import (
    SCALED_SIGNALS,
    CategoryIndexer,
    CategoryLiftModel,
    NumericAssembler,
    SeriesScaler,
    SeriesScalerModel,
    TableStage,
)
from shelfcast.session import run_concurrently
from shelfcast.sources import files


def fit_input_stages(training: DataFrame) -> PipelineModel:
    """Fit the stages that add the 42-feature ``numbers`` array, then six category codes, to ``select_model_rows`` output.

    Sales-derived features are left unscaled, so they capture the level of a series even if it is new.
    """
    estimators = (SeriesScaler(SCALED_SIGNALS), CategoryIndexer(CATEGORICAL_INPUTS))
    scaler, indexer = run_concurrently(
        training.sparkSession,
        (partial(estimator.fit, training) for estimator in estimators),
    )
    return PipelineModel([scaler, NumericAssembler(NUMERIC_INPUTS), indexer])


@dataclass(frozen=True)
class PipelineScorer(Scorer):
    """A pipeline whose last stage adds the predictions. ``PipelineModel.load`` can read it from ``pipeline/``."""

    spec: ModelSpec
    pipeline: PipelineModel
    trained_on: TrainingSummary

    @property
    def ranges(self) -> DataFrame:
        return next(
            stage.table
            for stage in self.pipeline.stages
            if isinstance(stage, SeriesScalerModel)
        )

    def score(self, rows: DataFrame) -> DataFrame:
        # Stages overwrite some columns, so preserve the original row in a struct.
        return self.pipeline.transform(rows.withColumn("given", struct("*"))).select(
            "given.*", *self.spec.predicted
        )

    def receive(self, rows: DataFrame) -> ScoringInputs:
        stages = self.pipeline.stages
        split_idx = 1 + max(
            idx for idx, stage in enumerate(stages) if isinstance(stage, TableStage)
        )
        features_df = PipelineModel(stages[:split_idx]).transform(rows)
        feature_cols = {
            name: [
                column
                for column in (f"{name}_code", f"{name}_embedding")
                if column in features_df.columns
            ]
            for name in (*CATEGORICAL_INPUTS, *NUMERIC_INPUTS)
        }
        numeric_cols = {}
        numeric_stages = (
            stage
            for stage in stages
            if isinstance(stage, (NumericAssembler, CategoryLiftModel))
        )
        for idx, name in enumerate(
            name for stage in numeric_stages for name in stage.getInputCols()
        ):
            numeric_cols[f"{name}_number"] = col("numbers")[idx]
            feature_cols[name].append(f"{name}_number")

        def score(modified_df: DataFrame) -> DataFrame:
            return PipelineModel(stages[split_idx:]).transform(
                modified_df.withColumn("numbers", array(*numeric_cols))
            )

        return ScoringInputs(features_df.withColumns(numeric_cols), feature_cols, score)

    def narrowed_to(self, rows: DataFrame) -> PipelineScorer:
        row_count, stages = rows.count(), self.pipeline.stages
        stages = [
            (
                stage.narrowed_to(rows, row_count)
                if isinstance(stage, TableStage)
                else stage
            )
            for stage in stages
        ]
        return replace(self, pipeline=PipelineModel(stages))

    def save(self, spark: SparkSession, folder: str) -> None:
        self.pipeline.write().session(spark).save(f"{folder}/pipeline")
        files.write_json(spark, f"{folder}/training.json", self.trained_on._asdict())
        self.spec.save(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> PipelineScorer:
        spec = ModelSpec.load(spark, folder)
        training_summary = TrainingSummary(**read_model_part(spark, folder, "training"))
        return cls(
            spec,
            PipelineModel.read().session(spark).load(f"{folder}/pipeline"),
            training_summary,
        )
