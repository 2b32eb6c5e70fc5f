"""Shared vector search helpers: input validation, dense matrix conversion and top-k ranking."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def get_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str, dtype: str
) -> DataFrame:
    """Return one ``vector`` per ``vec_id``, with its components cast to ``dtype``.

    Null ids, null vectors and vectors with a null or non-finite component are dropped. Rows are
    deduplicated by id, keeping the vector that sorts first.
    """
    typed_df = df.select(
        F.col(id_column).cast("bigint").alias("vec_id"),
        F.col(vector_column).cast(f"array<{dtype}>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda x: F.abs(x.cast("double")) < float("inf"))
    valid_df = typed_df.filter(F.col("vec_id").isNotNull() & is_finite)
    return valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Return a dense matrix with one row per vector, zero-padded to ``width``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(lengths), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def max_dimension(*vectors: pa.Array | pa.ChunkedArray) -> int:
    """Return the largest vector dimension across the given arrays."""
    return max(pc.max(pc.list_value_length(array)).as_py() or 0 for array in vectors)


def rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` scores with a 1-based ``rank``; ties go to the smaller id."""
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rank = F.row_number().over(window).alias("rank")
    return candidates.select("query_id", rank, "vec_id", "score").filter(
        F.col("rank") <= k
    )
