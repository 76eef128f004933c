"""Readers: text lines, Avro containers, whole files and stored tables."""

from recordflow.sources.avro import AVRO, read_avro
from recordflow.sources.files import read_files
from recordflow.sources.tables import load_table
from recordflow.sources.text import DEFAULT_TAG_RULES, read_lines, read_tagged, source_tag, tag_lines

__all__ = [
    "AVRO",
    "DEFAULT_TAG_RULES",
    "load_table",
    "read_avro",
    "read_files",
    "read_lines",
    "read_tagged",
    "source_tag",
    "tag_lines",
]
