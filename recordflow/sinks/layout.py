"""Output file layout shared by the sinks: ordering and file count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def arrange(df: DataFrame, sort_by: Sequence[str] | str | None = None, num_files: int | None = None) -> DataFrame:
    """Lay rows out for writing.

    * neither option: rows are written in parallel, one file per partition;
    * ``sort_by``: a global sort, so files and the lines in them follow the
      key in byte order (range partitioning keeps the sort parallel);
    * ``num_files``: exactly that many files (at most, for empty output);
    * both: ``num_files`` files that are ordered inside and among each other.
    """
    keys = [sort_by] if isinstance(sort_by, str) else list(sort_by or [])
    if num_files is not None and num_files < 1:
        raise ValueError("num_files must be at least 1")
    if keys and num_files:
        if num_files == 1:
            # One task writes the file, so the order must be made in that task:
            # merging sorted partitions does not always keep their order.
            return df.repartition(1).sortWithinPartitions(*keys)
        return df.repartitionByRange(num_files, *keys).sortWithinPartitions(*keys)
    if keys:
        return df.orderBy(*keys)
    if num_files:
        return df.repartition(num_files)
    return df
