"""The streamed profile table: late files, repeated files, restarts and merged bases."""

import random
from datetime import datetime, timedelta, timezone

from recordflow.streaming import profiles

START = datetime(2026, 3, 1, tzinfo=timezone.utc)


def table_of(spark, folder):
    return {r.userName: (r.gender, r.gender_code, r.provience) for r in profiles.read_profile_table(spark, folder).collect()}


def frame(spark, rows):
    return spark.createDataFrame(rows, "path string, offset long, line string, file_mtime timestamp")


def test_any_order_of_batches_gives_the_same_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(profiles, "MERGE_EVERY", 3)
    rng = random.Random(1)
    files = []
    for i in range(8):
        at = START + timedelta(hours=i // 2)  # two files share each time
        files.append([(f"f{i}", n, f"user{rng.randrange(5)} {rng.choice(['man', 'woman'])} p{i}-{n}", at) for n in range(4)])
    files[3].append(("f3", 9, "broken", START))
    want = {}
    for path, offset, line, at in sorted((row for rows in files for row in rows if row[2] != "broken"), key=lambda r: (r[3], r[0], r[1])):
        user, gender, place = line.split()
        want[user] = (gender, int(gender == "man"), place)
    for order in range(3):
        folder, shuffled = str(tmp_path / f"t{order}"), rng.sample(files, len(files))
        for i, rows in enumerate([*shuffled, shuffled[0]]):  # one file comes twice
            profiles.upsert_batch(frame(spark, rows), folder, i)
            if i in (2, 4):
                profiles.upsert_batch(frame(spark, rows), folder, i)  # replayed after a failure
        assert table_of(spark, folder) == want


def test_stream_resumes_after_a_stop_and_ignores_a_late_old_file(spark, tmp_path):
    landing, folder, checkpoint = (str(tmp_path / name) for name in ("landing", "table", "checkpoint"))

    def land(name, *rows):
        frame(spark, rows).coalesce(1).write.parquet(f"{landing}/{name}")

    def run():
        profiles.start_profile_stream(spark, landing, folder, checkpoint, available_now=True, max_files_per_trigger=1).awaitTermination()

    land("a", ("new", 0, "ann woman hunan", START + timedelta(days=2)), ("new", 8, "bob man henan", START))
    run()
    assert table_of(spark, folder) == {"ann": ("woman", 0, "hunan"), "bob": ("man", 1, "henan")}
    land("b", ("old", 0, "ann man old", START), ("old", 9, "cy man hebei", START))
    run()
    run()
    assert table_of(spark, folder) == {"ann": ("woman", 0, "hunan"), "bob": ("man", 1, "henan"), "cy": ("man", 1, "hebei")}


def test_table_without_any_batch_is_empty(spark, tmp_path):
    assert table_of(spark, str(tmp_path / "none")) == {}
