"""Turn (row, multiplicity) back into repeated rows without a hot task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CHUNK = 100_000


def expand_counts(df: DataFrame, count_col: str, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Repeat each row ``count_col`` times and drop the count column.

    A large multiplicity is cut into chunks that are spread over tasks by a
    shuffle on (row, chunk), so no single task generates a hot group alone.
    """
    n = F.col(count_col)
    chunks = df.where(n > 0).withColumn("_chunk", F.explode(F.sequence(F.lit(0), ((n - 1) / chunk).cast("long"))))
    spread = chunks.repartition(*[F.col(c) for c in df.columns if c != count_col], F.col("_chunk"))
    size = F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * chunk)
    return (
        spread.withColumn("_rep", F.explode(F.sequence(F.lit(1).cast("long"), size)))
        .drop("_rep", "_chunk", count_col)
    )
