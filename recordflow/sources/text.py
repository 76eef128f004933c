"""Line-oriented text files as DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Path substrings that identify the two kinds of input files, checked in this
# order (the action log wins when a path holds both), and the tag each gets.
DEFAULT_TAG_RULES: tuple[tuple[str, str], ...] = (
    ("user-logs-large.txt", "userLogsLarge"),
    ("user_info.txt", "userinfo"),
)


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row per line of the text files, with the file each came from.

    Columns: ``path`` (decoded file path) and ``line`` (terminator removed). A
    path given twice is read twice.
    """
    path_list = [paths] if isinstance(paths, str) else list(paths)
    # The scan reports URI-encoded paths; a literal '+' must survive decoding.
    decoded = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    frames = [
        spark.read.text(p).select(
            decoded.alias("path"),
            F.col("value").alias("line"),
        )
        for p in path_list
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def source_tag(path: Column | str, rules: Sequence[tuple[str, str]] = DEFAULT_TAG_RULES) -> Column:
    """Tag of the first rule whose substring occurs in the path; fail otherwise.

    The test is case-sensitive over the full path. A path that matches no rule
    fails the job with an error naming it.
    """
    p = F.col(path) if isinstance(path, str) else path
    expr = None
    for needle, tag in rules:
        cond = p.contains(needle)
        expr = F.when(cond, F.lit(tag)) if expr is None else expr.when(cond, F.lit(tag))
    return expr.otherwise(F.raise_error(F.concat(F.lit("no source tag matches input path "), p)))


def tag_lines(df: DataFrame, rules: Sequence[tuple[str, str]] = DEFAULT_TAG_RULES, path_col: str = "path") -> DataFrame:
    """Add a ``source`` column to rows that carry their file path."""
    return df.withColumn("source", source_tag(path_col, rules))


def read_tagged(spark: SparkSession, paths: str | Sequence[str], rules: Sequence[tuple[str, str]] = DEFAULT_TAG_RULES) -> DataFrame:
    """Read a mixed set of text files and label each line by its path."""
    return tag_lines(read_lines(spark, paths), rules)
