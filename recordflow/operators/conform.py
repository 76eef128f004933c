"""Conform rows to a record schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.schemas import RecordSchema


def conform(df: DataFrame, schema: RecordSchema, carry: tuple[str, ...] = ()) -> DataFrame:
    """Select the schema's fields by name, in its order, cast to its types.

    A missing column fails at once; a null value fails the job when the row is
    computed, naming the record and field. The casts run under the session's
    ANSI rules, so a count too large for an ``int`` field raises instead of
    wrapping around. ``carry`` names extra columns kept after the fields (for
    example the folder a row is written to).
    """
    missing = [n for n in schema.names if n not in df.columns]
    if missing:
        raise ValueError(f"{schema.name} needs columns {missing}; got {df.columns}")
    return df.select(
        *[
            F.coalesce(
                F.col(name).cast(kind),
                F.raise_error(F.lit(f"{schema.name}.{name} is required but a row has null")),
            ).alias(name)
            for name, kind in schema.fields
        ],
        *carry,
    )
