"""Small hand-built inputs covering the exact text, join, file and sink rules."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from recordflow.functions import checksum, decode_text, split_whitespace
from recordflow.operators import count_by, expand_counts, join_on_key, parse_fields
from recordflow.operators.parse import ACTION_FIELDS
from recordflow.plans import enrich
from recordflow.plans.archives import pack, read_archives, write_word_counts
from recordflow.plans.visits import count_visits_by_province
from recordflow.schemas import USER_ACTION_LOG, WORD_COUNT
from recordflow.sinks import OverlappingPathError, write_avro, write_key_values
from recordflow.sources import read_avro, read_files, read_lines, read_tagged
from recordflow.sources import files as source_files
from helpers import SF_SMALL

TOKEN_CASES = [
    ("a b", ["a", "b"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a b  ", ["a", "b"]),
    ("", [""]),
    ("   ", []),
    ("a\r\nb\r\n", ["a", "", "b"]),
    ("a\x0bb", ["a", "b"]),
    ("a\xa0b", ["a\xa0b"]),
    ("a \x85", ["a", "\x85"]),
    ("a　b ", ["a　b "]),
    ("a\x0c", ["a"]),
]


def test_split_whitespace(spark):
    df = spark.createDataFrame([(t,) for t, _ in TOKEN_CASES], "s string")
    got = [r[0] for r in df.select(split_whitespace("s")).collect()]
    assert got == [want for _, want in TOKEN_CASES]


def write_text(path, lines):
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(line + "\n" for line in lines))


# Made-up action and profile lines for the test (names and addresses are invented).
LOG = [
    "mike\tlogin\t10.0.0.1",
    "mike\tlogin\t10.0.0.1",
    "ana view 10.0.0.2 extra",
    "bo logout 10.0.0.3",
    "cy  view 10.0.0.4",
    "Mike login 10.0.0.5",
    "ghost login 10.0.0.6",
]
PROFILES = ["mike man henan", "ana woman hebei", "ana woman henan", "bo Man hubei", "cy man hebei", "idle man hunan"]
ENRICHED = sorted([
    ("ana", "view", "10.0.0.2", 0, "hebei"),
    ("ana", "view", "10.0.0.2", 0, "henan"),
    ("bo", "logout", "10.0.0.3", 0, "hubei"),
    ("cy", "", "view", 1, "hebei"),
    ("mike", "login", "10.0.0.1", 1, "henan"),
    ("mike", "login", "10.0.0.1", 1, "henan"),
])


@pytest.fixture()
def text_inputs(tmp_path):
    logs, profiles = tmp_path / "user-logs-large.txt", tmp_path / "user_info.txt"
    write_text(logs, LOG)
    write_text(profiles, PROFILES)
    return str(logs), str(profiles)


def test_enrich_and_count_from_text_files(spark, tmp_path, text_inputs):
    logs, profiles = text_inputs
    out = str(tmp_path / "out")
    enrich.write_enriched(read_lines(spark, logs), read_lines(spark, profiles), out, input_paths=[logs, profiles])
    records = read_avro(spark, f"{out}/enriched", USER_ACTION_LOG)
    assert sorted(tuple(r) for r in records.collect()) == ENRICHED
    write_key_values(count_visits_by_province(records), f"{out}/visits", "provience", "visits",
                     sort_by="provience", num_files=1)
    files = glob.glob(f"{out}/visits/part-*")
    assert len(files) == 1
    assert open(files[0], "rb").read() == b"hebei\t2\nhenan\t3\nhubei\t1\n"


def test_enrich_from_tagged_mixed_files(spark, tmp_path, text_inputs):
    mixed = read_tagged(spark, [os.path.dirname(text_inputs[0])])
    parts = {t: mixed.where(F.col("source") == t) for t in ("userLogsLarge", "userinfo")}
    out = str(tmp_path / "mixed")
    enrich.write_enriched(parts["userLogsLarge"], parts["userinfo"], out)
    assert sorted(tuple(r) for r in read_avro(spark, f"{out}/enriched", USER_ACTION_LOG).collect()) == ENRICHED


def test_unknown_source_tag_names_the_path(spark, tmp_path):
    other = tmp_path / "other.txt"
    write_text(other, ["x y z"])
    with pytest.raises(Exception, match="other.txt"):
        read_tagged(spark, str(other)).collect()


@pytest.mark.parametrize("line", ["", "mike login", "mike login ", "mike login  10.0.0.1"])
def test_malformed_lines_fail_or_drop(spark, line):
    df = spark.createDataFrame([("bo logout 10.0.0.3",), (line,)], "line string")
    with pytest.raises(Exception, match="malformed line"):
        parse_fields(df, ACTION_FIELDS, "fail").select("userName").collect()
    kept = parse_fields(df, ACTION_FIELDS, "drop").collect()
    assert [tuple(r) for r in kept] == [("bo", "logout", "10.0.0.3")]


def test_quarantine_reasons(spark):
    lines = spark.createDataFrame(
        [("p", 0, "", None), ("p", 1, "a b", None), ("p", 2, "a b ", None), ("p", 3, "a b  c", None), ("p", 4, " a b c", None)],
        "path string, offset long, line string, file_mtime timestamp",
    )
    got = sorted((r["offset"], r["reason"]) for r in enrich.quarantine(lines, lines.limit(0)).collect())
    assert got == [(0, "too_few_fields"), (1, "too_few_fields"), (2, "too_few_fields"), (3, "empty_third_field")]


# Made-up small files for the test.
SMALL_FILES = {
    "a.txt": (b"to be or not to be\n", "f9d804763c3031cc22323d79e165b562"),
    "b.txt": (b"To be,\r\nor\r\n", "26bca144421bb6b562ea063912196c74"),
    "c.txt": (b" be  be", "f8914710cf9cf8dccd667bc8cd86ad68"),
    "empty.txt": (b"", "d41d8cd98f00b204e9800998ecf8427e"),
    "blank.txt": (b" \n", "d784fa8b6d98d27699781bd9a7cf19f0"),
    "_u.txt": (b"not", "d529e941509eb9e9b9cfaeae1fe7ca23"),
    "zh.txt": ("河南 be".encode("utf-8"), "918bf9bf320c29e9d21e6d6612157417"),
}


def test_hidden_and_odd_names_keep_their_names(spark, tmp_path):
    inbox = tmp_path / "odd names"
    inbox.mkdir()
    (inbox / ".h.txt").write_bytes(b"h")
    (inbox / "s p%.txt").write_bytes(b"s")
    (inbox / "sub").mkdir()
    names = sorted(os.path.basename(r["path"]) for r in read_files(spark, str(inbox)).collect())
    assert names == [".h.txt", "s p%.txt"]


def test_directory_given_twice_is_read_twice(spark, tmp_path):
    (tmp_path / "x.txt").write_bytes(b"x")
    assert read_files(spark, [str(tmp_path), str(tmp_path)]).count() == 2


def test_invalid_utf8_and_gbk(spark):
    df = spark.createDataFrame([(bytes([0x61, 0xFF, 0x62]), bytes([0xBA, 0xD3, 0xC4, 0xCF]))], "u binary, g binary")
    row = df.select(decode_text("u").alias("t"), checksum("u").alias("m"), decode_text("g", "gbk").alias("z")).first()
    assert row["t"] == "a�b"
    assert row["m"] == "45b560b6678f428bcc2226dbdf5f23dd"
    assert row["z"] == "河南"


def test_key_value_lines_byte_order_and_no_quoting(spark, tmp_path):
    keys = ["\U0001F600", "a", "", "Ａ", "B", "é"]
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k string, v long")
    out = str(tmp_path / "kv")
    write_key_values(df, out, "k", "v", sort_by="k", num_files=1)
    text = open(glob.glob(f"{out}/part-*")[0], encoding="utf-8").read()
    assert [line.split("\t")[0] for line in text.splitlines()] == ["", "B", "a", "é", "Ａ", "\U0001F600"]
    q = spark.createDataFrame([("", 1), ('a"b', 2)], "k string, v long")
    write_key_values(q, out, "k", "v", sort_by="k", num_files=1)
    assert open(glob.glob(f"{out}/part-*")[0], encoding="utf-8").read() == '\t1\na"b\t2\n'


def test_word_count_overflow_and_required_fields(spark, tmp_path):
    big = spark.createDataFrame([("w", 2_147_483_648)], "word string, count long")
    with pytest.raises(Exception, match="2147483647"):
        write_word_counts(big, str(tmp_path / "big"))
    missing = spark.createDataFrame([(None, 1)], "word string, count long")
    with pytest.raises(Exception, match="required"):
        write_avro(missing, str(tmp_path / "null"), WORD_COUNT)


def test_avro_header_has_declared_schema_and_no_codec(spark, tmp_path):
    out = str(tmp_path / "wc")
    write_word_counts(spark.createDataFrame([("a", 1)], "word string, count long"), out)
    data = open(glob.glob(f"{out}/*.avro")[0], "rb").read(4096)
    assert data.startswith(b"Obj\x01")
    assert b'"name":"WordCount"' in data and b'"type":"int"' in data
    assert b"snappy" not in data and b"deflate" not in data
    assert b'["null"' not in data


def test_overwrite_replaces_and_overlap_is_refused(spark, tmp_path):
    out = str(tmp_path / "wc")
    write_word_counts(spark.createDataFrame([("a", 1)], "word string, count long"), out)
    write_word_counts(spark.createDataFrame([("b", 2)], "word string, count long"), out)
    assert [tuple(r) for r in read_avro(spark, out, WORD_COUNT).collect()] == [("b", 2)]
    source = read_avro(spark, out, WORD_COUNT)
    with pytest.raises(OverlappingPathError):
        write_avro(source, out, WORD_COUNT)
    with pytest.raises(OverlappingPathError):
        write_avro(source, str(tmp_path), WORD_COUNT)
    assert [tuple(r) for r in read_avro(spark, out, WORD_COUNT).collect()] == [("b", 2)]


def test_salted_join_equals_plain_join(spark):
    left = spark.createDataFrame(
        [("hot", i, "x") for i in range(500)] + [("cold", i, "y") for i in range(3)] + [(None, 0, "z")],
        "k string, i long, v string",
    )
    right = spark.createDataFrame([("hot", 1), ("hot", 2), ("cold", 3), ("none", 4)], "k string, w long")
    salted = join_on_key(left, right, "k", salt_by=["i"], rows_per_task=50)
    plain = left.join(right, "k")
    assert sorted(map(tuple, salted.select("k", "i", "v", "w").collect())) == sorted(
        map(tuple, plain.select("k", "i", "v", "w").collect())
    )
    assert salted.count() == 1003


def test_expand_counts(spark):
    df = spark.createDataFrame([("a", 3), ("b", 0), ("c", 250_001)], "k string, n long")
    got = count_by(expand_counts(df, "n", chunk=100_000), "k").collect()
    assert sorted(map(tuple, got)) == [("a", 3), ("c", 250_001)]


def test_profile_upsert_rerun_changes_nothing(spark, tmp_path):
    from recordflow.plans import users

    table = str(tmp_path / "profiles")
    first = sorted(map(tuple, users.profile_snapshot_upsert(spark, SF_SMALL, table).collect()))
    again = sorted(map(tuple, users.profile_snapshot_upsert(spark, SF_SMALL, table).collect()))
    assert first == again
    assert sorted(os.listdir(table)) == ["version=1"]


def test_line_paths_keep_odd_characters(spark, tmp_path):
    folder = tmp_path / "a+b 100%"
    folder.mkdir()
    write_text(folder / "x+y z%.txt", ["one two three"])
    paths = {r["path"] for r in read_lines(spark, str(folder)).collect()}
    assert paths == {f"file:{folder}/x+y z%.txt"}


def test_compact_by_directory_layout(spark, tmp_path):
    from recordflow.functions import parent_directory
    from recordflow.plans import archives

    out = str(tmp_path / "by_dir")
    summary = {r["directory"]: (r["files"], r["bytes"]) for r in archives.compact_by_directory(spark, SF_SMALL, out, 50_000).collect()}
    keys = {r["dir_key"]: r["directory"] for r in spark.read.parquet(f"{out}/summary").collect()}
    records = read_archives(spark, f"{out}/archives").select(
        "dir_key", parent_directory("fileName").alias("parent"), F.octet_length("context").alias("n")
    )
    per_dir = {}
    for r in records.collect():
        assert keys[r["dir_key"]] == r["parent"]
        files, size = per_dir.get(r["parent"], (0, 0))
        per_dir[r["parent"]] = (files + 1, size + r["n"])
    assert per_dir == summary
    biggest = max(summary, key=lambda d: summary[d][1])
    key = next(k for k, d in keys.items() if d == biggest)
    assert len(glob.glob(f"{out}/archives/dir_key={key}/*.avro")) > 1


def test_jobs_over_real_directories_and_archives(spark, tmp_path):
    from recordflow.plans import archives

    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for name, (data, _) in SMALL_FILES.items():
        (inbox / name).write_bytes(data)
    manifest = archives.compact_directories(spark, str(inbox), str(tmp_path / "arch"))
    assert sorted(r["md5"] for r in manifest.collect()) == sorted(d for _, d in SMALL_FILES.values())
    listed = {os.path.basename(r["fileName"]): (r["text"], r["md5"])
              for r in archives.inspect_archive_files(spark, str(tmp_path / "arch")).collect()}
    assert listed == {name: (data.decode("utf-8"), digest) for name, (data, digest) in SMALL_FILES.items()}
    counts = {r["word"]: r["count"] for r in archives.word_count_archive_files(
        spark, str(tmp_path / "arch"), str(tmp_path / "wc")).collect()}
    assert counts == {"": 4, "To": 1, "be": 5, "be,": 1, "not": 2, "or": 2, "to": 2, "河南": 1}
    with pytest.raises(OverlappingPathError):
        archives.compact_directories(spark, str(inbox), str(inbox / "out"))


def test_join_small_same_rows_broadcast_or_not(spark):
    from recordflow.operators import join_small

    big = spark.createDataFrame([(i % 7, i) for i in range(200)], "k long, v long")
    small = spark.createDataFrame([(k, k * 10) for k in range(5)], "k long, w long")
    broadcast = join_small(big, small, "k")
    shuffled = join_small(big, small, "k", max_rows=2)
    assert "BroadcastExchange" in broadcast._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, broadcast.collect())) == sorted(map(tuple, shuffled.collect()))
    assert broadcast.count() == sum(1 for i in range(200) if i % 7 < 5)


def test_local_directories_are_listed_by_tasks(spark, tmp_path, monkeypatch):
    def on_the_driver(*_):
        raise AssertionError("listed file by file on the driver")

    monkeypatch.setattr(source_files, "list_directory", on_the_driver)
    monkeypatch.setattr(source_files, "HELD_BYTES", 4)
    expected = {}
    for folder in ("a", "b c"):
        (tmp_path / folder / "sub").mkdir(parents=True)
        for name, data in (("x.txt", b"12345"), ("y.txt", b"1"), (".hidden", b"h"), ("empty", b"")):
            (tmp_path / folder / name).write_bytes(data)
            expected[str(tmp_path / folder / name)] = (len(data), data)
        (tmp_path / folder / ".x.txt.crc").write_bytes(b"checksum")
    rows = read_files(spark, [f"file://{tmp_path}/a", f"{tmp_path}/b c/"]).collect()
    assert len(rows) == 8
    assert {r.path: (r.length, bytes(r.content)) for r in rows} == expected
