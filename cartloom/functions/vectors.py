"""Helpers for passing feature columns to NumPy via Arrow."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from cartloom.functions.columns import number
from cartloom.session import pickle_module_by_value

pickle_module_by_value(__name__)


def require_double(name: str) -> Column:
    """Cast the column to double, failing the job on missing values so they cannot silently distort a model."""
    return F.coalesce(
        number(name),
        F.raise_error(F.lit(f"{name} has missing values; fill them first.")),
    )


def assemble_feature_array(features: Sequence[str]) -> Column:
    """Assemble the feature columns into an array of doubles."""
    return F.array(*[require_double(name) for name in features])


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column built by `assemble_feature_array` to a matrix with one row per feature vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1 if len(vectors) else 0)


def apply_to_matrix(
    function: Callable[[np.ndarray], np.ndarray], vectors: Column, return_type: str
) -> Column:
    """Apply `function` to the feature matrix of each Arrow batch, producing one value per row."""

    @F.arrow_udf(return_type)
    def apply(batch: pa.Array) -> pa.Array:
        return pa.array(function(to_matrix(batch)))

    return apply(vectors)
