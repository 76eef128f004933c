"""Reports about the log files themselves: landing times, copies and damage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.paths import log_hour
from recordflow.operators.parse import line_problem
from recordflow.plans.enrich import VALID_LINES_SQL
from recordflow.sources.tables import ACTION_LINES, PROFILE_LINES, load_table

# A file is late when it lands more than this many seconds after its hour ends.
LATE_AFTER_SECONDS = 3600


def _file_inventory(lines: DataFrame, source: str) -> DataFrame:
    # One row per (path, offset) first, so a file listed twice counts its lines once.
    per_line = lines.groupBy("path", "offset").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.max("file_mtime").alias("file_mtime"),
        F.max(line_problem(F.col("line")).isNotNull().cast("int")).alias("_invalid"),
    )
    return per_line.groupBy("path").agg(
        F.max("file_mtime").alias("file_mtime"),
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("_invalid").cast("long").alias("invalid_lines"),
    ).select(F.lit(source).alias("source"), "path", "file_mtime", "rows", "lines", "invalid_lines")


def log_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per action or profile file: landing time, rows read, distinct lines and invalid lines."""
    return _file_inventory(load_table(spark, data_dir, ACTION_LINES), "action").unionByName(
        _file_inventory(load_table(spark, data_dir, PROFILE_LINES), "profile")
    )


def late_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Action files that landed more than an hour after the hour they cover ended."""
    files = (
        load_table(spark, data_dir, ACTION_LINES)
        .groupBy("path")
        .agg(F.max("file_mtime").alias("file_mtime"), F.count_distinct("offset").alias("lines"))
        .withColumn("hour", log_hour("path"))
    )
    delay = F.unix_micros(F.col("file_mtime")) - F.unix_micros(F.col("hour") + F.expr("INTERVAL 1 HOUR"))
    seconds = F.floor(delay / F.lit(1_000_000)).cast("long")
    return (
        files.withColumn("delay_seconds", seconds)
        .where(delay > F.lit(LATE_AFTER_SECONDS * 1_000_000))
        .select("path", "hour", "file_mtime", "delay_seconds", "lines")
    )


# ---------------------------------------------------------------- result SQL
# DuckDB statements over the input tables registered as views under their names.

LATE_FILES_SQL = """
WITH f AS (
  SELECT path, max(file_mtime) AS file_mtime, count(DISTINCT "offset") AS lines,
         try_strptime(regexp_extract(path, 'dt=(\\d{4}-\\d{2}-\\d{2})/hr=(\\d{2})', 1) || ' ' ||
                      regexp_extract(path, 'dt=(\\d{4}-\\d{2}-\\d{2})/hr=(\\d{2})', 2), '%Y-%m-%d %H') AS hour
  FROM action_lines GROUP BY path)
SELECT path, hour, file_mtime,
       CAST(floor((epoch_us(file_mtime) - epoch_us(hour) - 3600000000) / 1000000) AS BIGINT) AS delay_seconds, lines
FROM f WHERE epoch_us(file_mtime) - epoch_us(hour) - 3600000000 > 3600000000
"""

LOG_FILE_INVENTORY_SQL = VALID_LINES_SQL + """
SELECT 'action' AS source, path, max(file_mtime) AS file_mtime, count(*) AS "rows", count(DISTINCT "offset") AS lines,
       count(DISTINCT CASE WHEN len(t) < 3 OR t[3] = '' THEN "offset" END) AS invalid_lines
FROM action_tokens GROUP BY path
UNION ALL
SELECT 'profile' AS source, path, max(file_mtime) AS file_mtime, count(*) AS "rows", count(DISTINCT "offset") AS lines,
       count(DISTINCT CASE WHEN len(t) < 3 OR t[3] = '' THEN "offset" END) AS invalid_lines
FROM profile_tokens GROUP BY path
"""
