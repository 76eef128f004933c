"""Category to indicator codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one profile gender value coded as 1; every other value, including other
# spellings of it, is coded 0.
MALE = "man"


def indicator(c: Column | str, positive: str = MALE) -> Column:
    """1 when the value equals ``positive`` exactly, else 0 (an ``int``)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col == F.lit(positive), F.lit(1)).otherwise(F.lit(0)).cast("int")
