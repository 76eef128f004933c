"""Rules shared by the operators on vectors: which rows can be used."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != float("inf"))


def usable(rows: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector is complete: present, of the usual length, every entry a finite number.

    The usual length is the most frequent one (the greater of equals), so a
    few damaged vectors don't stop a job. No row has a usual length of 0.
    """
    whole = rows.where(F.col(vector_col).isNotNull() & F.forall(vector_col, lambda x: is_finite(x.cast("double"))))
    lengths = whole.groupBy(F.size(vector_col).alias("size")).count().where("size > 0")
    usual = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    return whole.where(F.size(vector_col) == (usual["size"] if usual else -1))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long arrays as a matrix, one row per array."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
