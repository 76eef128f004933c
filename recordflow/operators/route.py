"""Split a tagged dataset into its sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def route(df: DataFrame, tags: Sequence[str], tag_col: str = "source") -> dict[str, DataFrame]:
    """One DataFrame per tag, holding the rows whose tag equals it exactly."""
    return {tag: df.where(F.col(tag_col) == F.lit(tag)) for tag in tags}
