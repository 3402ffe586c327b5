"""Lines written to files whose names come from the rows."""

import os

import pytest
from pyspark.sql import functions as F

from woonwaarde.sources import named_lines
from woonwaarde.sources.landing import scan_jsonl


def test_every_file_holds_its_lines_in_order(spark, tmp_path):
    # Made-up lines: one file has most of them, names hold folders, blanks and non-ASCII letters.
    rows = [(f"a/gemeente='s-Gravenhage Ü/f{0 if k % 3 else k % 40}.txt", k, None if k == 7 else f"line {k} é") for k in range(900)]
    df = spark.createDataFrame(rows, "file string, k int, line string").repartition(7)
    found = named_lines.write_named_lines(df, str(tmp_path), F.col("file"), F.coalesce("line", F.lit("")), (F.col("k"),)).collect()
    expected = {}
    for file, _, line in rows:
        expected.setdefault(file, []).append(line or "")
    assert {r["file"]: r["lines"] for r in found} == {file: len(lines) for file, lines in expected.items()} and len(found) == len(expected)
    for file, lines in expected.items():
        assert (tmp_path / file).read_text().split("\n") == [*lines, ""]
    assert not [f for _, _, files in os.walk(tmp_path / "a") for f in files if f.startswith(".")]
    assert scan_jsonl(spark, str(tmp_path), "f").count() == 899


def test_existing_files_stay_and_a_failed_write_leaves_none(spark, tmp_path):
    (tmp_path / "b.txt").write_text("earlier\n")
    df = spark.createDataFrame([("a.txt", "new"), ("b.txt", "new"), ("c.txt", "new")], "file string, line string")
    with pytest.raises(FileExistsError):
        named_lines.write_named_lines(df, str(tmp_path), F.col("file"), F.col("line"))
    assert (tmp_path / "b.txt").read_text() == "earlier\n"
    assert [f.name for f in tmp_path.iterdir() if f.suffix == ".txt"] == ["b.txt"]


def test_no_rows_write_no_files(spark, tmp_path):
    df = spark.createDataFrame([], "file string, line string")
    assert named_lines.write_named_lines(df, str(tmp_path), F.col("file"), F.col("line")).count() == 0
