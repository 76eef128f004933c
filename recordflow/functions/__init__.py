"""Column functions: tokens, text decoding, checksums and path parts."""

from recordflow.functions.paths import base_name, log_day, log_hour, parent_directory, utc_timestamp
from recordflow.functions.text import (
    EMPTY_MD5,
    WHITESPACE,
    checksum,
    decode_text,
    decode_utf8,
    first_bad_utf8_offset,
    is_valid_utf8,
    replacement_count,
    split_whitespace,
)

__all__ = [
    "EMPTY_MD5",
    "WHITESPACE",
    "base_name",
    "checksum",
    "decode_text",
    "decode_utf8",
    "first_bad_utf8_offset",
    "is_valid_utf8",
    "log_day",
    "log_hour",
    "parent_directory",
    "replacement_count",
    "split_whitespace",
    "utc_timestamp",
]
