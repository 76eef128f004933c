"""Jobs on stored records against plain Python over the small and the odd tables."""

import math
import os
import re
from collections import Counter, defaultdict

import pytest
from helpers import ODD, SF_SMALL
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from python_rules import decode, md5, rows, tokens
from recordflow.functions.paths import safe_relative_path
from recordflow.functions.text import detect_charset
from recordflow.operators import join
from recordflow.operators.join import join_counted
from recordflow.plans import records
from recordflow.sinks.guard import OverlappingPathError
from recordflow.sources.avro import read_avro

DATA = pytest.mark.parametrize("data_dir", [SF_SMALL, ODD], ids=["sf0.01", "odd"])


@DATA
def test_latest_versions_are_restored_as_files(spark, data_dir, tmp_path):
    out = str(tmp_path / "restored")
    latest = {}
    for r in sorted(rows(data_dir, "packed_files"), key=lambda r: (r["archive"].encode(), r["record_no"])):
        latest[r["file_name"]] = r["context"]
    os.makedirs(f"{out}/files/stale")
    found = records.restore_archive_files(spark, data_dir, out).collect()
    assert {r.fileName: (r.md5, r.bytes) for r in found} == {name: (md5(data), len(data)) for name, data in latest.items()}
    assert len({r.restored_path for r in found}) == len(found) == len(latest)
    on_disk = {os.path.relpath(os.path.join(folder, name), out) for folder, _, names in os.walk(f"{out}/files") for name in names}
    on_disk = {path for path in on_disk if not path.endswith(".crc")}
    assert on_disk == {r.restored_path for r in found} and not os.path.exists(f"{out}/files/stale")
    for r in found[:20]:
        with open(f"{out}/{r.restored_path}", "rb") as stream:
            assert stream.read() == latest[r.fileName]
    with pytest.raises(OverlappingPathError):
        records.restore_archive_files(spark, data_dir, f"{data_dir}/packed_files.parquet/x")


NAMES = ["a", "a/b", "a/", "/a", "", "/", "//", ".", "..", "../x", "a/../../x", "_a", ".a", "%2Ea", "a+", "a+/b", "A", "é", "e\u0301", "D:\\x\\y", "D:/x/y"]
NAMES += ["x" * 300, "x" * 301, "河" * 300, "河/" * 900, "河/" * 901, "a b", "a%20b", "=", "%"]


def test_paths_of_awkward_names_differ_and_stay_inside():
    paths = [safe_relative_path(name) for name in NAMES]
    assert len(set(paths)) == len(NAMES)
    folders = {path.rsplit("/", i)[0] for path in paths for i in range(1, path.count("/") + 1)}
    assert not folders & set(paths)
    for path in paths:
        assert len(path) < 3500 and all(part not in ("", ".", "..") and len(part) < 255 for part in path.split("/"))


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="a./%+=_\\é", max_size=6), st.text(alphabet="a./%+=_\\é", max_size=6))
def test_different_names_have_different_paths(a, b):
    assert (a == b) == (safe_relative_path(a) == safe_relative_path(b))


def charset_of(data: bytes) -> str:
    try:
        data.decode()
        return "UTF-8"
    except UnicodeDecodeError:
        pair = rb"[\xa1\xa3\xb0-\xf7][\xa1-\xfe]"
        whole = re.fullmatch(rb"(?:[\x00-\x7f]|(?!\xd7[\xfa-\xfe])" + pair + rb")*", data)
        return "GBK" if whole else "unknown"


@DATA
def test_archives_become_utf8(spark, data_dir, tmp_path):
    want, texts = {}, Counter()
    for r in rows(data_dir, "packed_files"):
        charset = charset_of(r["context"])
        data = r["context"].decode("gbk").encode() if charset == "GBK" else r["context"]
        want[r["archive"], r["record_no"]] = (r["file_name"], charset, md5(data), len(data))
        texts[r["file_name"], data] += 1
    found = records.archives_to_utf8(spark, data_dir, str(tmp_path)).collect()
    assert {(r.archive, r.record_no): tuple(r)[2:] for r in found} == want and len(found) == len(want)
    assert {"GBK", "UTF-8", "unknown"} <= {charset for _, charset, _, _ in want.values()}
    stored = read_avro(spark, f"{tmp_path}/archives").collect()
    assert Counter((r.fileName, bytes(r.context)) for r in stored) == texts


def test_charset_of_crafted_bytes(spark):
    # Byte strings made up to sit on the borders of the rule.
    cases = [b"", b"a\n", b"\xb0\xa1", b"\xb0\xa1\n", b"\xb0", b"\xd7\xf9", b"\xd7\xfa", b"\xf7\xfe", b"\xf8\xa1", b"\xa2\xa1", b"a\xa1\xa1", b"\xb0\xa0", b"\xff"]
    cases += [b"\xb0\xa1" * 200_000, b"\xb0\xa1" * 200_000 + b"\xb0"]
    frame = spark.createDataFrame([(i, bytearray(data)) for i, data in enumerate(cases)], "i int, data binary")
    assert {r.i: r.charset for r in frame.select("i", detect_charset("data").alias("charset")).collect()} == dict(enumerate(map(charset_of, cases)))


@DATA
def test_keywords_equal_brute_force(spark, data_dir):
    counts = {(r["archive"], r["record_no"]): Counter(filter(None, tokens(decode(r["context"])))) for r in rows(data_dir, "packed_files")}
    holders = Counter(word for words in counts.values() for word in words)
    found = defaultdict(dict)
    for r in records.record_keywords(spark, data_dir).collect():
        found[r.archive, r.record_no][r.rank] = (r.word, r.score)
    assert found.keys() == {key for key, words in counts.items() if words}
    for key, words in found.items():
        scored = {word: round(n * math.log(len(counts) / holders[word]), 6) for word, n in counts[key].items()}
        best = sorted(scored.items(), key=lambda pair: (-pair[1], pair[0].encode()))[:10]
        assert [words[i + 1] for i in range(len(words))] == [(word, pytest.approx(score, abs=2e-6)) for word, score in best]


def test_keyword_tasks_grow_with_the_words(spark, monkeypatch):
    monkeypatch.setattr(join, "SORTED_ROWS_PER_TASK", 10)
    texts = spark.range(4).select("id", F.array_join(F.transform(F.sequence(F.lit(0), F.lit(99)), lambda i: F.concat_ws("-", "id", i)), " ").cast("binary").alias("context"))
    found = records.keywords(texts, ["id"])
    assert found.rdd.getNumPartitions() == 40
    assert found.count() == 40


def test_counted_join_with_hot_and_rare_keys(spark):
    left = spark.range(1000).select(F.when(F.col("id") < 700, "hot").when(F.col("id") < 710, None).otherwise(F.col("id").cast("string")).alias("k"), "id")
    lookup = left.where("k IS NOT NULL AND id % 2 = 0 OR k = 'hot'").groupBy("k").agg(F.count(F.lit(1)).alias("n"), F.lit("v").alias("value"))
    want = left.join(lookup, "k").select("k", "id", "n", "value")
    for parts in (2, 10, 100_000):
        found = join_counted(left, lookup, "k", "n", parts)
        assert found.columns == want.columns and sorted(found.collect()) == sorted(want.collect())
