"""Positional whitespace-separated records: split, validate and project lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.text import WHITESPACE_CLASS, whitespace_to_tab

# Field names of the two line formats, in token order.
ACTION_FIELDS = ("userName", "actionType", "ipAddress")
PROFILE_FIELDS = ("userName", "gender", "provience")

TOO_FEW_FIELDS = "too_few_fields"
EMPTY_THIRD_FIELD = "empty_third_field"


_SEP = WHITESPACE_CLASS
_NOT_SEP = "[^" + WHITESPACE_CLASS[1:]


def _leading_fields(width: int) -> str:
    # The first width-1 tokens, each ended by one separator.
    return "(?:%s*%s){%d}" % (_NOT_SEP, _SEP, width - 1)


def line_is_valid(line: Column, width: int = 3) -> Column:
    """True when the line holds ``width`` tokens and the last of them is not empty.

    Equivalent to splitting at every whitespace character: the token after
    the ``width - 1``-th separator must start with a non-separator. One
    cached pattern, no token array.
    """
    return line.rlike("^" + _leading_fields(width) + _NOT_SEP)


def line_problem(line: Column, width: int = 3) -> Column:
    """Why a line is unusable as a record of ``width`` fields, or null when it is fine.

    Splitting at every whitespace character and dropping trailing empty
    tokens, a line needs ``width`` tokens and its last used token must not be
    empty; extra tokens are ignored and empty leading tokens are allowed.
    """
    has_width = line.rlike("(?s)^" + _leading_fields(width) + ".*" + _NOT_SEP)
    return F.when(line_is_valid(line, width), F.lit(None).cast("string")).when(
        ~has_width, F.lit(TOO_FEW_FIELDS)
    ).otherwise(F.lit(EMPTY_THIRD_FIELD))


def field(line: Column, index: int) -> Column:
    """Token ``index`` (from 0) of a line split at every whitespace character."""
    folded = whitespace_to_tab(line)
    return F.substring_index(F.substring_index(folded, "\t", index + 1), "\t", -1)


def with_problem(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add a ``_problem`` column for the line column."""
    return df.withColumn("_problem", line_problem(F.col(line_col)))


def parse_fields(
    df: DataFrame,
    names: Sequence[str],
    on_malformed: str = "fail",
    line_col: str = "line",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Project tokens 0..n-1 of each line to the named columns.

    ``on_malformed="fail"`` stops the job at the first unusable line. The check
    is a filter, so it still runs when later steps use only some of the
    fields. ``"drop"`` leaves unusable lines out (see :func:`malformed_lines`
    for the rows left out). ``keep`` names input columns carried along.
    """
    if on_malformed not in ("fail", "drop"):
        raise ValueError("on_malformed must be 'fail' or 'drop'")
    line = F.col(line_col)
    if on_malformed == "fail":
        checked = df.where(
            F.when(line_is_valid(line, len(names)), F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("malformed line ("), line_problem(line, len(names)), F.lit("): "), line))
            )
        )
    else:
        checked = df.where(line_is_valid(line, len(names)))
    return checked.select(*keep, *[field(F.col(line_col), i).alias(name) for i, name in enumerate(names)])


def malformed_lines(df: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Rows whose line is unusable, with a ``reason`` column."""
    return with_problem(df, line_col).where(F.col("_problem").isNotNull()).select(
        *keep, F.col(line_col), F.col("_problem").alias("reason")
    )
