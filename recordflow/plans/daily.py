"""The published report of visits per log day and province, kept current day by day.

The report is a Parquet table with one folder per day. When action files land,
late ones included, the days they belong to are counted anew and only their
folders are replaced; all other days keep their files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.paths import log_day, utc_timestamp
from recordflow.operators.join import join_small
from recordflow.plans.enrich import DEFAULT_CUTOFF, VALID_LINES_SQL, _exists, _inputs, parse_actions, parse_profiles
from recordflow.plans.visits import visits_by
from recordflow.session import run_dir
from recordflow.sinks.guard import guard_write
from recordflow.sources.tables import ACTION_LINES, PROFILE_LINES, load_table


def daily_visits(action_lines: DataFrame, profile_lines: DataFrame) -> DataFrame:
    """(day, provience, visits) of action lines that have a ``day`` column.

    Each day also has one row without a province and with no visits. It stands
    for "this day was counted" and lets a day that lost all its visits replace
    its old folder.
    """
    actions = parse_actions(action_lines, "drop").withColumn("day", log_day("path"))
    counted = visits_by(actions, parse_profiles(profile_lines, "drop"), ("day",), ("provience",)).select("day", "provience", "visits")
    days = action_lines.select("day").distinct()
    return counted.unionByName(days.select("day", F.lit(None).cast("string").alias("provience"), F.lit(0).cast("long").alias("visits")))


def publish_days(counted: DataFrame, report: str) -> None:
    """Replace the folders of exactly the days in ``counted``."""
    one_file_a_day = counted.repartition("day")
    one_file_a_day.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(report)


def read_report(spark: SparkSession, report: str) -> DataFrame:
    """The published report: (day, provience, visits)."""
    stored = spark.read.schema("provience string, visits long, day date").parquet(report)
    return stored.where(F.col("provience").isNotNull()).select("day", "provience", "visits")


def refresh_report(action_lines: DataFrame, profile_lines: DataFrame, report: str, cutoff: str) -> DataFrame:
    """Count the days anew that got files after ``cutoff`` (UTC), publish them and return their rows.

    A touched day is counted over all its action lines, whenever they landed,
    and over all profiles. A rerun counts the same days from the same lines,
    so it changes nothing.
    """
    spark = action_lines.sparkSession
    lines = action_lines.withColumn("day", log_day("path")).where(F.col("day").isNotNull())
    touched = lines.where(F.col("file_mtime") > utc_timestamp(cutoff)).select("day").distinct()
    publish_days(daily_visits(join_small(lines, touched, "day", "left_semi"), profile_lines), report)
    return join_small(read_report(spark, report), touched, "day", "left_semi").select("day", "provience", "visits")


def daily_province_report_refresh(
    spark: SparkSession, data_dir: str, out: str | None = None, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Refresh the published daily visits per province for the days that newly landed files touch.

    The report lies under ``out/report``. If there is none yet, it is first
    published as of the cutoff. Returns the rows of the refreshed days.
    """
    out = out or run_dir(spark, "daily_province_report")
    actions, profiles = load_table(spark, data_dir, ACTION_LINES), load_table(spark, data_dir, PROFILE_LINES)
    guard_write(actions, out, _inputs(data_dir))
    report = f"{out}/report"
    if not _exists(spark, report):
        known = actions.withColumn("day", log_day("path")).where(F.col("day").isNotNull() & (F.col("file_mtime") <= utc_timestamp(cutoff)))
        publish_days(daily_visits(known, profiles), report)
    return refresh_report(actions, profiles, report, cutoff)


# ---------------------------------------------------------------- result SQL
# DuckDB statement over the input tables registered as views under their names.

REFRESHED_DAYS_SQL = VALID_LINES_SQL + f""",
touched AS (
  SELECT DISTINCT regexp_extract(path, 'dt=(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS day
  FROM action_lines WHERE file_mtime > TIMESTAMPTZ '{DEFAULT_CUTOFF}+00')
SELECT CAST(hour AS DATE) AS day, provience, count(*) AS visits
FROM enriched WHERE strftime(hour, '%Y-%m-%d') IN (SELECT day FROM touched) GROUP BY 1, 2
"""
