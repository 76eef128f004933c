"""Writers: Avro records, key/value text lines, and the overwrite guard."""

from recordflow.sinks.avro import write_avro
from recordflow.sinks.guard import OverlappingPathError, check_output_path, guard_write
from recordflow.sinks.text import key_value_lines, write_key_values

__all__ = [
    "OverlappingPathError",
    "check_output_path",
    "guard_write",
    "key_value_lines",
    "write_avro",
    "write_key_values",
]
