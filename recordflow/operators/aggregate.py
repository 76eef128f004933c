"""Counting by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, key: Sequence[str] | str, name: str = "count") -> DataFrame:
    """Number of rows per distinct key, as a ``bigint`` column ``name``.

    Spark counts map-side before the shuffle, so a hot key costs one partial
    row per task rather than one shuffled row per input row.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def top_by_count(df: DataFrame, count_col: str, key: str, n: int, rank_col: str = "rank") -> DataFrame:
    """The ``n`` rows with the largest count, ties broken by key in byte order.

    Uses a per-partition top-k followed by a single merge of at most
    ``n`` rows per partition, never a full sort of the input.
    """
    top = df.orderBy(F.col(count_col).desc(), F.col(key).asc()).limit(n)
    window = Window.orderBy(F.col(count_col).desc(), F.col(key).asc())
    return top.withColumn(rank_col, F.row_number().over(window).cast("int"))
