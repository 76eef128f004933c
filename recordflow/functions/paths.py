"""Column functions for file paths."""

from __future__ import annotations

import hashlib
from urllib.parse import quote

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOUR_SEGMENT = r"dt=(\d{4}-\d{2}-\d{2}/hr=\d{2})"
_DAY_PATTERN = r"dt=(\d{4}-\d{2}-\d{2})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def log_hour(path: Column | str) -> Column:
    """UTC start of the hour named by the ``dt=YYYY-MM-DD/hr=HH`` segments of a path.

    One pattern match extracts the segment and fixed positions give its
    parts. The instant is counted in seconds from the epoch, so it does not
    depend on the session time zone. Paths without the segments give null.
    """
    seg = F.regexp_extract(_col(path), _HOUR_SEGMENT, 1)
    day = F.unix_date(F.substring(seg, 1, 10).cast("date")).cast("long")
    hour = F.substring(seg, 15, 2).cast("long")
    return F.when(seg != "", F.timestamp_seconds(day * 86400 + hour * 3600))


def utc_timestamp(text: str) -> Column:
    """Timestamp literal for ``YYYY-MM-DD HH:MM:SS`` read as UTC, whatever the session zone."""
    from datetime import datetime

    t = datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    return F.make_timestamp(
        F.lit(t.year), F.lit(t.month), F.lit(t.day), F.lit(t.hour), F.lit(t.minute),
        F.lit(t.second).cast("decimal(8,6)"), F.lit("UTC"),
    )


def log_day(path: Column | str) -> Column:
    """Date named by the ``dt=YYYY-MM-DD`` segment of a path."""
    p = _col(path)
    return F.when(p.rlike(_DAY_PATTERN), F.to_date(F.regexp_extract(p, _DAY_PATTERN, 1), "yyyy-MM-dd"))


def parent_directory(path: Column | str) -> Column:
    """Everything before the last ``/`` of a path."""
    p = _col(path)
    return F.regexp_extract(p, r"^(.*)/[^/]*$", 1)


def base_name(path: Column | str) -> Column:
    """Everything after the last ``/`` of a path."""
    p = _col(path)
    return F.regexp_extract(p, r"([^/]*)$", 1)


# File systems allow 255 bytes for a name and about 4096 for a path.
_NAME_LIMIT, _PATH_LIMIT = 200, 3000


def _safe_name(part: str) -> str:
    name = quote(part, safe=" ")
    if name[:1] in (".", "_"):  # not '.' or '..', and not hidden from Spark's readers
        name = f"%{ord(name[0]):02X}{name[1:]}"
    if len(name) > _NAME_LIMIT:
        name = f"{name[:100]}={hashlib.sha256(part.encode()).hexdigest()}"
    return name


def safe_relative_path(stored_name: str) -> str:
    """A path for a file of any stored name that stays inside its folder; different names have different paths.

    Characters other than ASCII letters, digits, spaces and ``.-_~`` are
    written as %XX. Folders end with ``+``, so a file and a folder of one name
    can stand side by side. Names that are too long for a file system are cut
    and end with ``=`` and their SHA-256. Windows names become a single name.
    """
    *folders, last = stored_name.split("/")
    path = "/".join([*[f"{_safe_name(folder)}+" for folder in folders], _safe_name(last) or "%"])
    return path if len(path) <= _PATH_LIMIT else f"={hashlib.sha256(stored_name.encode()).hexdigest()}"
