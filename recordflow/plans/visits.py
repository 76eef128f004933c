"""Visit counts over enriched records.

An enriched record exists for every pair of a valid action row and a valid
profile row of the same user. Counting those pairs never needs the pairs
themselves: per user, the number of action rows (by any action-side key) times
the number of profile rows (by any profile-side key) is the number of enriched
rows with those keys. Both sides are therefore aggregated per user first, map
side, and only the small per-user aggregates are joined. A user holding a
large share of all lines costs one row per task instead of a hot join task.

``visits_by_province`` itself follows the stored pipeline: it reads the
enriched Avro records back and writes tab-separated lines.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.operators.encode import indicator
from recordflow.plans.enrich import VALID_LINES_SQL, _inputs, parse_actions, parse_profiles, write_enriched
from recordflow.schemas import USER_ACTION_LOG
from recordflow.session import run_dir
from recordflow.sinks.text import write_key_values
from recordflow.sources.avro import read_avro
from recordflow.sources.tables import ACTION_LINES, PROFILE_LINES, load_table

# Accuracy of the approximate distinct count (relative standard deviation).
DISTINCT_RSD = 0.01
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20260301


def per_user_pairs(
    actions: DataFrame, profiles: DataFrame, action_keys: Sequence[str] = (), profile_keys: Sequence[str] = ("provience",)
) -> DataFrame:
    """(userName, *action_keys, *profile_keys, visits) with visits = action rows * profile rows."""
    a = actions.groupBy("userName", *action_keys).agg(F.count(F.lit(1)).alias("_m"))
    p = profiles.groupBy("userName", *profile_keys).agg(F.count(F.lit(1)).alias("_n"))
    return a.join(p, "userName").select(
        "userName", *action_keys, *profile_keys, (F.col("_m") * F.col("_n")).alias("visits")
    )


def visits_by(
    actions: DataFrame, profiles: DataFrame, action_keys: Sequence[str] = (), profile_keys: Sequence[str] = ("provience",)
) -> DataFrame:
    """Number of enriched rows per (action_keys, profile_keys), as ``visits``."""
    return (
        per_user_pairs(actions, profiles, action_keys, profile_keys)
        .groupBy(*action_keys, *profile_keys)
        .agg(F.sum("visits").alias("visits"))
    )


def _parsed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (
        parse_actions(load_table(spark, data_dir, ACTION_LINES), "drop"),
        parse_profiles(load_table(spark, data_dir, PROFILE_LINES), "drop"),
    )


def count_visits_by_province(enriched: DataFrame) -> DataFrame:
    """Visits (rows, not distinct users) per province of enriched records."""
    return enriched.groupBy("provience").agg(F.count(F.lit(1)).alias("visits"))


def read_key_value_lines(spark: SparkSession, path: str, key: str, value: str) -> DataFrame:
    """Parse ``key<TAB>value`` lines back into (key string, value bigint)."""
    parts = F.split(F.col("value"), "\t", 2)
    return spark.read.text(path).select(F.get(parts, 0).alias(key), F.get(parts, 1).cast("long").alias(value))


def visits_by_province(
    spark: SparkSession, data_dir: str, out: str | None = None, sort: bool = False, num_files: int | None = None
) -> DataFrame:
    """Enrich, write Avro, read it back and write ``provience<TAB>visits`` lines.

    Returns the counts parsed back from the written text files. ``sort`` orders
    lines by province in byte order; ``num_files=1`` writes one file.
    """
    out = out or run_dir(spark, "visits_by_province")
    write_enriched(
        load_table(spark, data_dir, ACTION_LINES), load_table(spark, data_dir, PROFILE_LINES), f"{out}/stage",
        on_malformed="drop", input_paths=_inputs(data_dir),
    )
    enriched = read_avro(spark, f"{out}/stage/enriched", USER_ACTION_LOG)
    counts = count_visits_by_province(enriched)
    write_key_values(
        counts, f"{out}/visits", "provience", "visits", sort_by="provience" if sort else None, num_files=num_files,
        input_paths=[f"{out}/stage"],
    )
    return read_key_value_lines(spark, f"{out}/visits", "provience", "visits")


def visits_sorted_single_file(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write one province-ordered file and return its lines with their 1-based position."""
    out = out or run_dir(spark, "visits_sorted_single_file")
    counts = visits_by(*_parsed(spark, data_dir))
    write_key_values(counts, f"{out}/visits", "provience", "visits", sort_by="provience", num_files=1,
                     input_paths=_inputs(data_dir))
    lines = spark.read.text(f"{out}/visits").withColumn("_pos", F.monotonically_increasing_id())
    parts = F.split(F.col("value"), "\t", 2)
    # The file holds one line per province; numbering it is one ordered pass.
    numbered = lines.withColumn("line_no", F.row_number().over(Window.orderBy("_pos")).cast("long"))
    return numbered.select(
        "line_no", F.get(parts, 0).alias("provience"), F.get(parts, 1).cast("long").alias("visits")
    )


def visits_by_province_and_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched records per (province, action type), from per-user aggregates."""
    actions, profiles = _parsed(spark, data_dir)
    return visits_by(actions, profiles, ("actionType",), ("provience",)).select("provience", "actionType", "visits")


def visits_by_gender_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched records per gender code, from per-user aggregates."""
    actions, profiles = _parsed(spark, data_dir)
    coded = profiles.withColumn("gender", indicator("gender"))
    return visits_by(actions, coded, (), ("gender",))


def hourly_visits_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched records per (log hour, province), the hour taken from the action file path."""
    actions, profiles = _parsed(spark, data_dir)
    return visits_by(actions, profiles, ("hour",), ("provience",)).select("hour", "provience", "visits")


def distinct_visitors_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visiting users and visits per province.

    After the per-user aggregation every (user, province) pair is one row, so
    the distinct count is a plain row count.
    """
    actions, profiles = _parsed(spark, data_dir)
    pairs = per_user_pairs(actions, profiles)
    return pairs.groupBy("provience").agg(
        F.count(F.lit(1)).alias("visitors"), F.sum("visits").alias("visits")
    )


def approx_distinct_visitors_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct visiting users per province."""
    actions, profiles = _parsed(spark, data_dir)
    users = actions.select("userName").distinct()
    visited = profiles.select("userName", "provience").join(users, "userName", "left_semi")
    return visited.groupBy("provience").agg(
        F.approx_count_distinct("userName", DISTINCT_RSD).cast("double").alias("visitors_est")
    )


def _binomial(n: pd.Series, seed: pd.Series, p: float) -> pd.Series:
    out = np.empty(len(n), dtype=np.int64)
    for i, (trials, s) in enumerate(zip(n.to_numpy(), seed.to_numpy())):
        out[i] = np.random.default_rng(int(s) & 0xFFFFFFFFFFFFFFFF).binomial(int(trials), p)
    return pd.Series(out)


def approx_visits_from_sample(
    spark: SparkSession, data_dir: str, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Visits per province estimated from a Bernoulli sample of enriched rows.

    Keeping each of the m*n enriched rows of a (user, province) group with
    probability p keeps Binomial(m*n, p) of them, so the sample is drawn per
    group from the per-user aggregates without producing the rows. The draw
    is seeded by the group key, so a retried task draws the same sample.
    """
    actions, profiles = _parsed(spark, data_dir)
    pairs = per_user_pairs(actions, profiles)
    draw = F.pandas_udf(lambda n, s: _binomial(n, s, fraction), T.LongType())
    kept = pairs.withColumn("kept", draw(F.col("visits"), F.xxhash64("userName", "provience", F.lit(seed))))
    return (
        kept.groupBy("provience")
        .agg(F.sum("kept").alias("kept"))
        .where(F.col("kept") > 0)
        .select("provience", (F.col("kept") / F.lit(fraction)).alias("visits_est"))
    )


# ---------------------------------------------------------------- result SQL
# DuckDB statements over the input tables registered as views under their names.

VISITS_BY_PROVINCE_SQL = VALID_LINES_SQL + "SELECT provience, count(*) AS visits FROM enriched GROUP BY provience"

VISITS_NUMBERED_BY_PROVINCE_SQL = VALID_LINES_SQL + """
SELECT row_number() OVER (ORDER BY provience) AS line_no, provience, visits
FROM (SELECT provience, count(*) AS visits FROM enriched GROUP BY provience)
"""

VISITS_BY_PROVINCE_AND_ACTION_SQL = VALID_LINES_SQL + (
    "SELECT provience, actionType, count(*) AS visits FROM enriched GROUP BY provience, actionType"
)

VISITS_BY_GENDER_CODE_SQL = VALID_LINES_SQL + "SELECT gender, count(*) AS visits FROM enriched GROUP BY gender"

HOURLY_VISITS_BY_PROVINCE_SQL = VALID_LINES_SQL + (
    "SELECT hour, provience, count(*) AS visits FROM enriched GROUP BY hour, provience"
)

DISTINCT_VISITORS_BY_PROVINCE_SQL = VALID_LINES_SQL + (
    "SELECT provience, count(DISTINCT userName) AS visitors, count(*) AS visits FROM enriched GROUP BY provience"
)
