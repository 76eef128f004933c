"""Word totals that grow with a listing: each file is counted once, and earlier parts stay."""

import os

from recordflow.plans import archives


def listing(spark, *files):
    return spark.createDataFrame([(name, bytearray(text, "utf-8")) for name, text in files], "path string, content binary")


def totals(spark, table):
    return {word: count for word, count in archives.read_word_totals(spark, table).collect()}


def modified(table):
    return {f"{folder}/{name}": os.stat(f"{folder}/{name}").st_mtime_ns for folder, _, names in os.walk(table) for name in names}


def test_only_new_files_are_counted(spark, tmp_path):
    table = str(tmp_path / "totals")
    old = [("a", "x y"), ("b", "y"), ("b", "y")]
    assert archives.merge_word_counts(listing(spark, *old), table) == 3
    assert totals(spark, table) == {"x": 1, "y": 3}
    before = modified(table)
    assert archives.merge_word_counts(listing(spark, *old), table) == 0 and modified(table) == before
    # One more file, one more copy, and one file with new content.
    grown = [*old, ("c", "z x"), ("b", "y"), ("a", "x y w")]
    assert archives.merge_word_counts(listing(spark, *grown), table) == 3
    assert totals(spark, table) == {"x": 3, "y": 5, "z": 1, "w": 1}
    assert before.items() <= modified(table).items()
    # A listing that shrinks takes nothing away.
    assert archives.merge_word_counts(listing(spark, ("c", "z x")), table) == 0
    assert totals(spark, table)["x"] == 3


def test_a_part_without_its_list_of_files_is_written_again(spark, tmp_path):
    table = str(tmp_path / "totals")
    archives.merge_word_counts(listing(spark, ("a", "x")), table)
    archives.write_word_counts(spark.createDataFrame([("half", 7)], "word string, count long"), f"{table}/counts-1")
    assert totals(spark, table) == {"x": 1}
    archives.merge_word_counts(listing(spark, ("a", "x"), ("b", "x")), table)
    assert totals(spark, table) == {"x": 2}


def test_an_empty_listing_makes_an_empty_table(spark, tmp_path):
    table = str(tmp_path / "totals")
    assert archives.merge_word_counts(listing(spark), table) == 0 and totals(spark, table) == {}
