"""Helpers shared by the corpus operators: tables, row identity, text rules."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.session import checkpoint_root
from recordflow.sources.tables import table_path

# Words are runs of anything but these six ASCII characters.
SPACES = " \t\n\x0b\f\r"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Names of the columns the operators add to identify a row.
ROW_ID = "_row_id"
ROW_HASH = "_row_hash"
ROW_KEY = [ROW_ID, ROW_HASH]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; text of ASCII characters alone takes the faster built-in."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def keyed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add the row key: the id (any value, null too) and a hash of the text.

    Repeated rows share a key and so get the same answer; two rows with one id
    but different texts stay apart.
    """
    return docs.withColumns({ROW_ID: F.col(id_col), ROW_HASH: F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))})


def join_by_row(docs: DataFrame, found: DataFrame, how: str = "left", few: bool = False) -> DataFrame:
    """Join per-row results to keyed documents; the results are the hashed side, so texts are not sorted.

    With ``few`` results, which the caller has counted, texts are not shuffled either.
    """
    right = found.withColumnsRenamed({name: f"{name}_r" for name in ROW_KEY}).hint("broadcast" if few else "shuffle_hash")
    on = docs[ROW_ID].eqNullSafe(right[f"{ROW_ID}_r"]) & (docs[ROW_HASH] == right[f"{ROW_HASH}_r"])
    return docs.join(right, on, how).drop(*[f"{name}_r" for name in ROW_KEY])
