"""Record schemas of the stored datasets.

Four Avro records are written and read by the jobs:

* ``UserActionLog``: one action-log line enriched with the user's profile.
* ``SmallFile``: one packed file of an archive (name and raw bytes).
* ``StoredRecord``: the same with the archive and position it came from.
* ``WordCount``: one word and its number of occurrences.

Field names are part of the stored format and are resolved by name when a
file is read, so they keep their historical spellings (``provience`` for the
province and ``context`` for the file content). Every field is required.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from importlib import resources

from pyspark.sql import SparkSession
from pyspark.sql import types as T

_AVRO_TO_SPARK = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "long": T.LongType(),
    "bytes": T.BinaryType(),
    "boolean": T.BooleanType(),
    "double": T.DoubleType(),
    "float": T.FloatType(),
}


@dataclass(frozen=True)
class RecordSchema:
    """An Avro record schema together with its Spark struct."""

    json: str

    @property
    def parsed(self) -> dict:
        return json.loads(self.json)

    @property
    def name(self) -> str:
        return self.parsed["name"]

    @property
    def fields(self) -> list[tuple[str, T.DataType]]:
        out = []
        for field in self.parsed["fields"]:
            kind = field["type"]
            if not isinstance(kind, str) or kind not in _AVRO_TO_SPARK:
                raise ValueError(f"unsupported Avro field type {kind!r} in {self.name}.{field['name']}")
            out.append((field["name"], _AVRO_TO_SPARK[kind]))
        return out

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.fields]

    @property
    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(n, t, nullable=False) for n, t in self.fields])


def _packaged(name: str) -> RecordSchema:
    text = resources.files(__package__).joinpath(name).read_text(encoding="utf-8")
    return RecordSchema(json.dumps(json.loads(text)))


USER_ACTION_LOG = _packaged("user_action_log.avsc")
SMALL_FILE = _packaged("small_file.avsc")
STORED_RECORD = _packaged("stored_record.avsc")
WORD_COUNT = _packaged("word_count.avsc")


def packaged_schema_path(name: str) -> str:
    """Local path of a schema file shipped with the package, e.g. ``word_count.avsc``."""
    return str(resources.files(__package__).joinpath(name))


def load_schema(spark: SparkSession, path: str) -> RecordSchema:
    """Load an ``.avsc`` file from any Hadoop file system.

    The file is read once, as a single whole-text row, so a schema kept next to
    the data on a distributed file system works the same as a local one.
    """
    row = spark.read.option("wholetext", True).text(path).first()
    if row is None:
        raise ValueError(f"schema file {path} is empty")
    return RecordSchema(json.dumps(json.loads(row[0])))
