"""Spark ML vector construction from SQL expressions, and JVM-side matrix multiplication."""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import PCAModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseMatrix, DenseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, from_json
from pyspark.sql.types import StructType


def sparse_vector(size: str, indices: str, values: str) -> Column:
    """Build a sparse vector from SQL expressions for its size, ascending indices and values.

    Spark SQL has no sparse vector constructor, but ``from_json`` can parse the serialized form without a Python UDF.
    """
    struct_expr = f"named_struct('type', 0, 'size', {size}, 'indices', {indices}, 'values', {values})"
    vector_json = expr(f"to_json(named_struct('vector', {struct_expr}))")
    return from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def with_matrix_product(
    rows: DataFrame, output_col: str, array_expr: str, matrix: np.ndarray
) -> DataFrame:
    """Add the array column ``output_col``: ``array_expr`` multiplied by a matrix with one row per array element.

    MLlib's PCA transform is exactly this multiplication, run with BLAS in the JVM. The query plan stays small
    regardless of matrix size, whereas SQL would need one term per weight. Only the Java API exposes the
    constructor that accepts a matrix.
    """
    output_dim = matrix.shape[1]
    weights = DenseMatrix(*matrix.shape, matrix.ravel("F"))
    variances = DenseVector(np.zeros(output_dim))
    pca_model = PCAModel(
        PCAModel._new_java_obj(
            "org.apache.spark.ml.feature.PCAModel", output_col, weights, variances
        )
    )
    pca_model._set(k=output_dim, inputCol="_factor", outputCol="_product")
    projected_df = pca_model.transform(
        rows.withColumn("_factor", array_to_vector(expr(array_expr)))
    )
    return projected_df.withColumn(output_col, vector_to_array("_product")).drop(
        "_factor", "_product"
    )
