"""Plain-Python restatements of the text rules, for brute-force comparisons."""

import codecs
import hashlib
import re

import pyarrow.parquet as pq

WS = " \t\n\x0b\x0c\r"
_SPLIT = re.compile("[ \t\n\x0b\x0c\r]")


def tokens(text: str) -> list[str]:
    """Split at every single whitespace character, dropping trailing empty tokens."""
    if text == "":
        return [""]
    trimmed = text.rstrip(WS)
    if trimmed == "":
        return []
    return _SPLIT.split(trimmed)


def decode(data: bytes) -> str:
    return data.decode("utf-8", "replace")


def md5(data: bytes) -> str:
    return hashlib.md5(data).hexdigest()


_FOUND: list[int] = []


def _record_bad_bytes(err):
    _FOUND.append(err.start)
    return ("\ufffd", err.end)


codecs.register_error("recordflow-test-record", _record_bad_bytes)


def utf8_problems(data: bytes) -> tuple[int | None, int]:
    """(offset of the first ill-formed subsequence, number of U+FFFD that repair inserts)."""
    _FOUND.clear()
    data.decode("utf-8", "recordflow-test-record")
    return (_FOUND[0] if _FOUND else None), len(_FOUND)


def rows(data_dir: str, table: str, columns=None) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet", columns=columns).to_pylist()


def line_fields(line: str):
    t = tokens(line)
    if len(t) < 3 or t[2] == "":
        return None
    return t[:3]
