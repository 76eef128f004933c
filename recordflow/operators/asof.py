"""As-of join: each row meets the latest state of its key at its own time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The time of a key is cut into spans of this length, each merged by a task of its own.
DEFAULT_SPAN_SECONDS = 86_400


def join_as_of(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    take: Sequence[str],
    newest: Sequence[str] = (),
    span_seconds: int = DEFAULT_SPAN_SECONDS,
) -> DataFrame:
    """``left`` rows with the ``take`` columns of the last ``right`` row of their key at or before their time.

    Among ``right`` rows of one key and time, the greatest ``newest`` columns
    win. Left rows never multiply; those without an earlier state, with a null
    key or with a null time vanish, and right rows with null key or time never
    count.

    Both sides are merged in order of time, and the last state is carried
    forward. A key with very many rows is split by time: the state at the
    start of each span is found from one row per span, so spans are merged
    apart from each other. Of the left side only the different moments take
    part in this; repeated ones are joined to their answer afterwards.
    """
    span = F.floor(F.col("at") / (span_seconds * 1_000_000)).alias("span")
    state = F.max(F.struct(*newest, *take)).alias("state")
    known = right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull())
    states = known.groupBy(key, F.unix_micros(right_time).alias("at")).agg(state).select("*", span)
    nothing = F.lit(None).cast(states.schema["state"].dataType).alias("state")
    present = left.where(F.col(key).isNotNull() & F.col(left_time).isNotNull())
    moments = present.select(key, F.unix_micros(left_time).alias("at")).distinct().select("*", span)

    ends = states.groupBy(key, "span").agg(F.max_by("state", "at").alias("state"))
    asked = moments.select(key, "span").distinct().select(key, "span", nothing)
    per_span = ends.unionByName(asked).groupBy(key, "span").agg(F.first("state", ignorenulls=True).alias("state"))
    before = Window.partitionBy(key).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_span.select(key, "span", F.last("state", ignorenulls=True).over(before).alias("state"))

    # Order within a span: the state carried in, then by time; a state counts from its own moment on.
    merged = (
        carried.where(F.col("state").isNotNull()).select(key, "span", F.lit(None).cast("long").alias("at"), F.lit(0).alias("turn"), "state")
        .unionByName(states.select(key, "span", "at", F.lit(0).alias("turn"), "state"))
        .unionByName(moments.select(key, "span", "at", F.lit(1).alias("turn"), nothing))
    )
    so_far = Window.partitionBy(key, "span").orderBy(F.asc_nulls_first("at"), "turn").rowsBetween(Window.unboundedPreceding, 0)
    answers = merged.withColumn("state", F.last("state", ignorenulls=True).over(so_far)).where("turn = 1 AND state IS NOT NULL")
    answers = answers.select(F.col(key).alias("_key"), F.col("at").alias("_at"), F.col("state").alias("_state"))
    found = left.join(answers, (F.col(key) == F.col("_key")) & (F.unix_micros(left_time) == F.col("_at")))
    return found.select(*left.columns, *[F.col(f"_state.{name}").alias(name) for name in take])
