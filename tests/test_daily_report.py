"""The published daily report changes only where new files landed."""

import os
from datetime import datetime, timezone

from recordflow.plans import daily

PROFILES = [("p/user_info.txt", 0, "ann man henan"), ("p/user_info.txt", 9, "bob woman hunan")]


def lines(spark, rows):
    full = [(*row[:3], datetime.fromisoformat(row[3] if len(row) > 3 else "2026-03-01T00:00:00").replace(tzinfo=timezone.utc)) for row in rows]
    return spark.createDataFrame(full, "path string, offset long, line string, file_mtime timestamp")


def stored_files(report):
    return {day: sorted(os.listdir(f"{report}/{day}")) for day in os.listdir(report) if day.startswith("day=")}


def test_only_touched_days_are_replaced(spark, tmp_path):
    report, profiles = str(tmp_path / "report"), lines(spark, PROFILES)
    old = [
        ("a/dt=2026-03-01/hr=05/x", 0, "ann view 1.1.1.1", "2026-03-01T06:00:00"),
        ("a/dt=2026-03-02/hr=05/x", 0, "ann view 1.1.1.1", "2026-03-02T06:00:00"),
        ("a/dt=2026-03-03/hr=05/x", 0, "bob view 1.1.1.1", "2026-03-03T06:00:00"),
    ]
    first = daily.refresh_report(lines(spark, old), profiles, report, "2026-01-01 00:00:00")
    assert sorted((str(r.day), r.provience, r.visits) for r in first.collect()) == [
        ("2026-03-01", "henan", 1), ("2026-03-02", "henan", 1), ("2026-03-03", "hunan", 1),
    ]
    before = stored_files(report)
    # A late file for the second day, one without any valid line for a new day, and a day whose only line was corrected away.
    late = [
        ("a/dt=2026-03-02/hr=07/y", 0, "bob buy 2.2.2.2", "2026-03-05T00:00:01"),
        ("a/dt=2026-03-04/hr=07/y", 0, "broken", "2026-03-05T00:00:01"),
        ("a/dt=2026-03-03/hr=05/x", 0, "nobody view 1.1.1.1", "2026-03-05T00:00:01"),
    ]
    now = lines(spark, old[:2] + late)
    refreshed = daily.refresh_report(now, profiles, report, "2026-03-05 00:00:00")
    assert sorted((str(r.day), r.provience, r.visits) for r in refreshed.collect()) == [("2026-03-02", "henan", 1), ("2026-03-02", "hunan", 1)]
    after = stored_files(report)
    assert after["day=2026-03-01"] == before["day=2026-03-01"] and after["day=2026-03-02"] != before["day=2026-03-02"]
    whole = lambda: sorted(tuple(r) for r in daily.read_report(spark, report).collect())
    once = whole()
    assert len(once) == 3
    daily.refresh_report(now, profiles, report, "2026-03-05 00:00:00")
    assert whole() == once and stored_files(report)["day=2026-03-01"] == before["day=2026-03-01"]
    assert daily.refresh_report(now, profiles, report, "2026-04-01 00:00:00").count() == 0 and whole() == once
