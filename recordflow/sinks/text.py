"""Key/value text sink: one ``key<TAB>value`` line per row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.sinks.guard import guard_write
from recordflow.sinks.layout import arrange


def key_value_lines(df: DataFrame, key: str, value: str) -> DataFrame:
    """Render rows as raw ``key<TAB>value`` lines, with no quoting or escaping.

    A null key or value fails the job: it would otherwise vanish from the line.
    """
    def required(name: str):
        c = F.col(name).cast("string")
        return F.coalesce(c, F.raise_error(F.lit(f"null {name} cannot be written as a text line")))

    return df.select(F.concat_ws("\t", required(key), required(value)).alias("value"), F.col(key).alias("_key"))


def write_key_values(
    df: DataFrame,
    path: str,
    key: str,
    value: str,
    *,
    sort_by: Sequence[str] | str | None = None,
    num_files: int | None = None,
    mode: str = "overwrite",
    input_paths: Sequence[str] = (),
) -> None:
    """Write ``key<TAB>value`` lines to text files under ``path``.

    ``sort_by`` orders lines by the key in UTF-8 byte order (name the key
    column); ``num_files=1`` writes a single file.
    """
    guard_write(df, path, input_paths)
    lines = key_value_lines(df, key, value)
    sort_keys = ["_key"] if sort_by else None
    arrange(lines, sort_keys, num_files).select("value").write.mode(mode).text(path)
