"""Structured Streaming versions of the jobs, over files as they land."""
from recordflow.streaming.profiles import read_profile_table, start_profile_stream

__all__ = [
    "read_profile_table",
    "start_profile_stream",
]
