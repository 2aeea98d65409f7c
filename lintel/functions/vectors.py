"""Conversions between Spark columns and the vectors and matrices used by models."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse MLlib vector from ascending indices and their values.

    Spark has no column function for this, but `from_json` accepts the vector's underlying struct,
    which avoids both a dense array and a Python worker.
    """
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    vector_struct = F.struct(*[value.alias(name) for name, value in fields.items()])
    return F.from_json(
        F.to_json(F.struct(vector_struct.alias("v"))),
        StructType([StructField("v", VectorUDT())]),
    )["v"]


def arrow_to_matrix(arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a batch of equal-length arrays to an (element, row) matrix, filling nulls with -1. Runs on executors."""
    if isinstance(arrays, pa.ChunkedArray):
        arrays = arrays.combine_chunks()
    return arrays.flatten().fill_null(-1).to_numpy().reshape(len(arrays), -1).T.copy()


def matrix_to_arrow(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array; the inverse of `arrow_to_matrix`. Runs on executors."""
    length, n_rows = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * length, matrix.T.ravel()
    )
