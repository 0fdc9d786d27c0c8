"""CSV logs read in byte ranges: the same records wherever the ranges fall."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random
import tempfile

import pytest

from cohortlab.operators import search
from cohortlab.sources.csv_ranges import ends_open, read_log_records


def made_up_log(seed: int, rows: int = 60) -> tuple[bytes, list[list[str]]]:
    """A log with quoted commas, quotes and line breaks, and its records."""
    draw = random.Random(seed)
    parts = ["a", "id77", ",", '"', "\n", "\r\n", " ", "漢", "x\"y"]
    records = [["uid", "Event_Name", "a,\"b\"\nc"]]
    records += [["".join(draw.choice(parts) for _ in range(draw.randrange(9))) for _ in range(draw.choice([3, 3, 4]))] for _ in range(rows)]
    out = io.StringIO()
    csv.writer(out, lineterminator="\r\n" if seed % 2 else "\n").writerows(records)
    return ("\ufeff" * (seed % 2) + out.getvalue() + "\n\n").encode(), records[1:]


@pytest.mark.parametrize("seed", [1, 2])
def test_records_do_not_depend_on_the_ranges(spark, seed):
    body, records = made_up_log(seed)
    folder = tempfile.mkdtemp(prefix="run-")
    with open(f"{folder}/log.csv", "wb") as file:
        file.write(body)
    expected = sorted(tuple(r) for r in records)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    hits = []
    try:
        for size in ("23", "400", "100000"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            spark.conf.set("spark.sql.files.openCostInBytes", "1")
            found = read_log_records(spark, f"{folder}/log.csv")
            got = search.with_cells(found).collect()
            assert sorted(tuple(r.cells) for r in got) == expected
            assert {tuple(r.header) for r in got} == {("uid", "Event_Name", 'a,"b"\nc')}
            hits.append(sorted(map(tuple, search.find_ids_in_log(found, ["id77", "none"]).collect())))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert all(h == hits[0] for h in hits)
    assert hits[0][-1] == ("none", "NOT FOUND", "-", 0, len(records))
    assert sum(h[3] for h in hits[0]) == sum("id77" in cell for r in records for cell in r)


def test_quotes_open_only_at_the_start_of_a_cell():
    assert not ends_open('a"b,c', False) and not ends_open('"a""b",', False) and not ends_open('"a"b"c,d', False)
    assert ends_open('a,"b', False) and ends_open('"a""', False) and ends_open('"a","', False)
    assert not ends_open('b",c', True) and ends_open('b"",c', True) and ends_open('b","c', True)


def test_part_files_each_have_a_header(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    spark.range(100).selectExpr("cast(id as string) uid", "'login' event_name").repartition(4).write.option("header", True).csv(f"{folder}/log")
    found = search.find_ids_in_log(read_log_records(spark, f"{folder}/log"), ["99", "login"])
    assert sorted(map(tuple, found.collect())) == [("99", "login", "uid", 1, 100), ("login", "login", "event_name", 100, 100)]


def test_the_newest_log_may_be_empty_or_missing(spark):
    schema = "file_id long, path string, modified_at timestamp_ntz, body string"
    for body, records in ((None, None), ("", 0), ("uid,event_name\n", 0), ("uid,event_name\n8,login\n\n9,x\n", 2)):
        rows = [] if body is None else [(1, "a/x.CSV", dt.datetime(2024, 1, 1), body)]
        scan, hits = search.log_seek(spark.createDataFrame(rows, schema), ["7"])
        assert [tuple(r) for r in scan.collect()] == ([] if records is None else [(1, "a/x.CSV", "x.CSV", records)])
        assert [tuple(r) for r in hits.collect()] == [("7", "NOT FOUND", "-", 0)]
