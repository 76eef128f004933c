"""Equi-joins that stay balanced when a few keys hold most of the rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A key with more rows than this on the large side is spread over several
# tasks; smaller keys join as usual.
DEFAULT_ROWS_PER_TASK = 2_000_000
# At most this many hot keys are salted explicitly (bounded list on the
# driver); adaptive skew-join handling covers anything beyond it.
MAX_HOT_KEYS = 256
# Upper bound on the parts one key is split into. The right side's rows of
# that key are repeated once per part, which stays small because a key that
# is hot on both sides would produce an unbounded m*n output anyway.
MAX_SALTS = 32768


def hot_keys(df: DataFrame, key: str, min_rows: int, max_keys: int = MAX_HOT_KEYS) -> list[tuple[object, int]]:
    """Keys with at least ``min_rows`` rows, largest first, at most ``max_keys``.

    Counting is a map-side-combined aggregate, and only a bounded top list
    reaches the Spark driver.
    """
    counts = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") >= min_rows)
        .orderBy(F.col("_rows").desc())
        .limit(max_keys)
    )
    return [(r[0], int(r[1])) for r in counts.collect()]


# Share of rows sampled to find hot keys. The sample only plans the join (how
# many tasks a key is split over); every row is still joined.
HOT_KEY_SAMPLE = 0.01


def sampled_hot_keys(
    rows: DataFrame,
    key: str,
    rows_per_task: int,
    fraction: float = HOT_KEY_SAMPLE,
    max_keys: int = MAX_HOT_KEYS,
    prepare=None,
) -> list[tuple[object, int]]:
    """Keys estimated to hold more than ``rows_per_task`` rows, from a Bernoulli sample.

    A key that large shows up about ``rows_per_task * fraction`` times in the
    sample, so it is found with near certainty, while the sample costs a
    fraction of a full count. ``prepare`` turns sampled raw rows into rows
    with the key (parsing only the sample). Returns (key, estimated rows).
    """
    sample = rows.sample(fraction=fraction, seed=7)
    if prepare is not None:
        sample = prepare(sample)
    found = hot_keys(sample, key, max(1, int(rows_per_task * fraction / 2)), max_keys)
    return [(k, int(n / fraction)) for k, n in found]


def _salt_counts(hot: Sequence[tuple[object, int]], rows_per_task: int) -> dict[object, int]:
    return {k: min(MAX_SALTS, max(2, math.ceil(n / rows_per_task))) for k, n in hot}


def _salt_lookup(key: Column, salts: dict[object, int]) -> Column:
    expr = None
    for k, n in salts.items():
        cond = key == F.lit(k)
        expr = F.when(cond, F.lit(n)) if expr is None else expr.when(cond, F.lit(n))
    return expr.otherwise(F.lit(1))


def join_on_key(
    left: DataFrame,
    right: DataFrame,
    key: str,
    *,
    salt_by: Sequence[str] | None = None,
    rows_per_task: int | None = DEFAULT_ROWS_PER_TASK,
    hot: Sequence[tuple[object, int]] | None = None,
) -> DataFrame:
    """Inner equi-join on ``key``, many-to-many: m and n rows of a key give m*n.

    Unmatched rows of either side vanish; nothing is deduplicated and null
    keys never match. When ``rows_per_task`` is set, keys of ``left`` with
    more rows than that are split: their left rows get a deterministic salt
    (a hash of the ``salt_by`` columns, so a retried task assigns the same
    salt), and their right rows are repeated once per salt. Each salted part
    then joins in its own task.
    """
    if rows_per_task is None:
        return left.join(right, on=key, how="inner")
    if hot is None:
        hot = hot_keys(left, key, rows_per_task)
    if not hot:
        return left.join(right, on=key, how="inner")
    salts = _salt_counts(hot, rows_per_task)
    salt_cols = [F.col(c) for c in (salt_by or left.columns)]
    n_salts = _salt_lookup(F.col(key), salts)
    left_salted = left.withColumn("_salt", F.pmod(F.xxhash64(*salt_cols), n_salts.cast("long")).cast("int"))
    right_salted = right.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), (n_salts - 1).cast("int")))
    )
    return left_salted.join(right_salted, on=[key, "_salt"], how="inner").drop("_salt")


# Largest row count of a side that is broadcast; larger sides are shuffled.
BROADCAST_MAX_ROWS = 1_000_000


def join_small(
    big: DataFrame, small: DataFrame, on: str | Sequence[str], how: str = "inner", max_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Join a side that is usually small, broadcasting it only when it is.

    The small side is counted first; it is broadcast only if it has at most
    ``max_rows`` rows, otherwise Spark plans a shuffled join (with adaptive
    skew handling).
    """
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), on=on, how=how)
    return big.join(small, on=on, how=how)


# Rows that one task sorts when their number is known before.
SORTED_ROWS_PER_TASK = 500_000


def tasks_for(spark: SparkSession, rows: int | None) -> int:
    """Tasks to sort ``rows`` rows with, so that the memory of each stays the same however many rows there are.

    Adaptive execution sizes tasks by compressed bytes, and rows that repeat
    their keys are many times larger in memory.
    """
    return max(spark.sparkContext.defaultParallelism, math.ceil((rows or 0) / SORTED_ROWS_PER_TASK))


def join_counted(rows: DataFrame, lookup: DataFrame, key: str, count_col: str, parts: int = 10_000) -> DataFrame:
    """Join rows to a lookup that has one row per key and tells how many ``rows`` have it.

    Keys with more than one of ``parts`` equal shares of all rows are
    broadcast; there can't be more than ``parts`` of them. All others are
    shuffled, where none is large enough to hold up a task. Rows are read
    once, and rows without a match vanish.
    """
    values = F.struct(*[c for c in lookup.columns if c != key])
    total = lookup.agg(F.sum(count_col)).first()[0] or 0
    hot = F.col(count_col) > math.ceil(total / parts)
    known = rows.join(F.broadcast(lookup.where(hot).select(key, values.alias("_hot"))), key, "left")
    # Rows that have their answer are dealt out evenly: no key of theirs is looked up.
    deal = F.when(F.col("_hot").isNull(), 0).otherwise(1 + F.pmod(F.xxhash64(*rows.columns), F.lit(parts)))
    rest = lookup.where(~hot).select(F.col(key).alias("_key"), F.lit(0).cast("long").alias("_deal"), values.alias("_rest"))
    open_key = F.when(F.col("_hot").isNull(), F.col(key))
    dealt = known.withColumns({"_deal": deal.cast("long"), "_key": open_key}).repartition(tasks_for(rows.sparkSession, total), "_key", "_deal")
    joined = dealt.join(rest, ["_key", "_deal"], "left")
    found = joined.withColumn("_found", F.coalesce("_hot", "_rest")).where(F.col("_found").isNotNull())
    return found.select(*rows.columns, "_found.*")
