"""Archives stay below their size limit, however compressible or uneven the files are."""

import glob
import os
from collections import Counter, defaultdict

import pandas as pd
import pytest
from helpers import ODD, SF_SMALL
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from python_rules import decode, md5, rows
from recordflow.plans import archives


@given(st.lists(st.lists(st.integers(0, 150), max_size=9), max_size=9))
def test_archives_are_bounded_and_few(batches):
    numbers = [int(n) for batch in archives.archive_numbers(iter([pd.Series(b, dtype="int64") for b in batches]), 100) for n in batch]
    sizes = [size for batch in batches for size in batch]
    held = defaultdict(list)
    for number, size in zip(numbers, sizes, strict=True):
        held[number].append(size)
    assert numbers == sorted(numbers)
    assert all(sum(group) <= 100 or sum(map(bool, group)) == 1 for group in held.values())
    assert len(held) <= 1 + 2 * sum(sizes) / 100


def test_compressible_files_are_split_by_their_real_size(spark, tmp_path):
    # 4 MB of zeros take a few kB as Parquet.
    spark.range(40, numPartitions=2).select(F.col("id").cast("string").alias("fileName"), F.expr("cast(repeat('0', 100000) AS binary)").alias("context")).write.parquet(f"{tmp_path}/in")
    out = f"{tmp_path}/out"
    archives.pack(spark.read.parquet(f"{tmp_path}/in"), out, target_bytes=300_000)
    files = glob.glob(f"{out}/**/*.avro", recursive=True)
    assert max(map(os.path.getsize, files)) < 310_000 and len(files) <= 1 + 3 * 4_000_000 / 300_000
    back = archives.read_archives(spark, out)
    assert back.columns == ["fileName", "context"] and back.select("fileName").distinct().count() == 40


@pytest.mark.parametrize("data_dir", [SF_SMALL, ODD], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("limit", [3_000, 1 << 20])
def test_index_tells_where_each_file_lies(spark, data_dir, limit, tmp_path):
    out = str(tmp_path)
    index = archives.pack_indexed_archives(spark, data_dir, out, limit).collect()
    contents = [(r["path"], r["content"]) for r in rows(data_dir, "small_files") if r["content"] is not None]
    assert Counter((r.fileName, r.md5, r.bytes) for r in index) == Counter((path, md5(data), len(data)) for path, data in contents)
    held = defaultdict(list)
    for r in index:
        held[r.archive].append(r.bytes)
    assert all(sum(sizes) <= limit or len(sizes) == 1 for sizes in held.values())
    assert len(held) <= 1 + 3 * sum(len(data) for _, data in contents) / limit
    r = index[len(index) // 2]
    one = archives.read_archives(spark, f"{out}/{r.archive}").where(F.col("fileName") == r.fileName)
    assert r.md5 in {md5(bytes(row.context)) for row in one.collect()}


@pytest.mark.parametrize("data_dir", [SF_SMALL, ODD], ids=["sf0.01", "odd"])
def test_stored_records_are_listed_from_archive_files(spark, data_dir, tmp_path):
    found = archives.inspect_archive(spark, data_dir, str(tmp_path))
    want = sorted((r["archive"], r["record_no"], r["file_name"], decode(r["context"]), md5(r["context"])) for r in rows(data_dir, "packed_files"))
    assert sorted(map(tuple, found.collect())) == want and glob.glob(f"{tmp_path}/archives/*.avro")


def test_damaged_and_lost_records_are_shown_by_name(spark):
    # Manifest entries made up for the test: "a" came back twice, one copy damaged; "b" is lost; "c" was never listed.
    source = [("a", "1", 5), ("a", "1", 5), ("b", "2", 6), ("d", "3", 7), ("d", "4", 8)]
    back = [("a", "1", 5), ("a", "9", 4), ("c", "2", 6), ("d", "4", 8), ("d", "3", 7)]
    frames = [spark.createDataFrame(rows, "fileName string, md5 string, bytes long") for rows in (source, back)]
    assert sorted(map(tuple, archives.compare_manifests(*frames).collect()), key=repr) == [
        ("a", "1", 5, "1", 5, True), ("a", "1", 5, "9", 4, False), ("b", "2", 6, None, None, False),
        ("d", "3", 7, "3", 7, True), ("d", "4", 8, "4", 8, True),
    ]
