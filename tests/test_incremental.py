"""Incremental enrichment, strict mode and old files, on small made-up log lines."""

import os
from datetime import datetime

import pytest

from recordflow.plans.enrich import incremental_enrich_since, write_enriched

LINES = "path string, offset long, line string, file_mtime timestamp"


def row(name, line, day):
    return (f"logs/{name}/user-logs-large.txt", 0, line, datetime(2026, 3, day))


def write(spark, folder, table, rows, mode="append"):
    spark.createDataFrame(rows, LINES).coalesce(1).write.mode(mode).parquet(f"{folder}/{table}.parquet")


def test_rerun_from_a_cutoff_leaves_newer_files_to_the_next_run(spark, tmp_path):
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    write(spark, data, "profile_lines", [row("p", "ann woman henan", 1)])
    write(spark, data, "action_lines", [row("a", "ann view 1.1.1.1", 5)])
    first = "2026-03-02 00:00:00"
    assert incremental_enrich_since(spark, data, out, first).count() == 1
    write(spark, data, "action_lines", [row("b", "ann login 1.1.1.1", 7)])
    assert incremental_enrich_since(spark, data, out, "2026-03-05 00:00:00").count() == 1
    assert incremental_enrich_since(spark, data, out, first).count() == 1
    assert incremental_enrich_since(spark, data, out, "2026-03-20 00:00:00").count() == 0
    ends = {r.previous_cutoff: r.next_cutoff for r in spark.read.parquet(f"{out}/cutoffs/*").collect()}
    assert ends[first].day == 5 and ends["2026-03-20 00:00:00"].day == 20


@pytest.mark.parametrize("side", ["actions", "profiles"])
def test_strict_mode_fails_even_if_the_other_side_is_empty(spark, tmp_path, side):
    bad, none = spark.createDataFrame([row("a", "onlyone", 5)], LINES), spark.createDataFrame([], LINES)
    with pytest.raises(Exception, match="onlyone|malformed|invalid"):
        write_enriched(*((bad, none) if side == "actions" else (none, bad)), str(tmp_path / "out"))
