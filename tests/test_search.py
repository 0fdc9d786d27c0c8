"""Identifier search, CSV export parsing and saved responses against brute-force versions."""

from __future__ import annotations

import json
import random

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F
from cohortlab.functions.csvtext import without_mark, split_cells, split_records
from cohortlab.functions.idfilter import candidate_finder
from cohortlab.operators import search
from cohortlab.plans import log_jobs
from cohortlab.sources import envelopes
from compare import assert_same_rows, spark_rows

IDS = list(log_jobs.SEARCH_IDS)

# A made-up export: byte-order mark, blank label, extra cell, ids inside JSON text.
SMALL_EXPORT = (
    "﻿event_name,#event_name,uid,props\n"
    'login,x,1001,"{""friend"":""1001,1001""}"\n'
    ",buy,21001,\n"
    " ,,1002,note,1001\n"
)


def _exports(spark, bodies):
    rows = [(i, f"logs/f{i}.csv", body) for i, body in enumerate(bodies)]
    df = spark.createDataFrame(rows, "file_id long, path string, body string")
    return df.withColumn("modified_at", F.lit("2025-01-01 00:00:00").cast("timestamp_ntz"))


def test_small_export(spark):
    out = search.find_ids(_exports(spark, [SMALL_EXPORT]), ["1001", "1002", "9999"])
    assert sorted(spark_rows(out)) == sorted([
        ("1001", "login", "uid", 1),
        ("1001", "login", "props", 1),
        ("1001", "buy", "uid", 1),
        ("1001", "Unknown", "Column_4", 1),
        ("1002", "Unknown", "uid", 1),
        ("9999", "NOT FOUND", "-", 0),
    ])


def test_empty_ids_are_rejected(spark):
    with pytest.raises(ValueError):
        search.find_ids(_exports(spark, [SMALL_EXPORT]), ["", None])


def test_csv_records_match_python_csv(spark):
    # Made-up bodies with quoting corner cases.
    bodies = [
        'a,b\r\n"x,1","y""z"\r\n\r\n"multi\nline",\n',
        '﻿h\n,\n"",x\nab"c,d"e\n"q"tail,z',
        "only_header",
        "",
    ]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = df.select(F.transform(split_records(without_mark("body")), split_cells).alias("r")).collect()
    for body, row in zip(bodies, got):
        exp = [r for r in __import__("csv").reader(__import__("io").StringIO(body.lstrip("﻿"), newline="")) if r]
        assert [list(x) for x in row.r] == exp


def test_line_breaks_in_cells_are_kept(spark):
    # A made-up export: quoted breaks of both kinds, and a carriage return that ends no line.
    body = 'id,event_name,note\r\n1,x,"a\r\nb"\r\n2,x,c\rd\r\n\r\n3,x,"e\nf"\r\n'
    cells = search.log_cells(_exports(spark, [body])).where("column_name = 'note'").collect()
    assert sorted((r.record_no, r.cell) for r in cells) == [(1, "a\r\nb"), (2, "c\rd"), (3, "e\nf")]


def test_search_reads_its_input_once(spark, data_root):
    ids = spark.createDataFrame([("1001",)], "target_id string")
    exports = spark.read.parquet(f"{data_root}/sf0.01/log_exports.parquet")
    events = spark.read.parquet(f"{data_root}/sf0.01/event_log.parquet")
    for found in (search.find_ids(exports, IDS), search.find_ids(exports, ids), search.find_ids_in_events(events, IDS)):
        assert found._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1


def _hits(cells, ids, per_file=False):
    """Hits counted by DuckDB over the listed cells, as a join of cells and identifiers."""
    cell_table, id_table = cells.toPandas(), pd.DataFrame({"id": ids})
    keys = ("file_id, " if per_file else "") + "id, event_name, column_name"
    con = duckdb.connect()
    con.register("cells", cell_table)
    con.register("ids", id_table)
    found = con.execute(f"SELECT {keys}, count(*) FROM cells JOIN ids ON contains(cell, id) GROUP BY {keys}").fetchall()
    return found if per_file else found + [(i, "NOT FOUND", "-", 0) for i in ids if i not in {r[0] for r in found}]


def test_cells_and_summary_of_a_small_export(spark):
    exports = _exports(spark, [SMALL_EXPORT])
    got = [(r.record_no, r.column_index, r.column_name, r.event_name, r.cell) for r in search.log_cells(exports).collect()]
    assert sorted(got) == [
        (1, 0, "event_name", "login", "login"), (1, 1, "#event_name", "login", "x"), (1, 2, "uid", "login", "1001"),
        (1, 3, "props", "login", '{"friend":"1001,1001"}'),
        (2, 1, "#event_name", "buy", "buy"), (2, 2, "uid", "buy", "21001"),
        (3, 0, "event_name", "Unknown", " "), (3, 2, "uid", "Unknown", "1002"), (3, 3, "props", "Unknown", "note"), (3, 4, "Column_4", "Unknown", "1001"),
    ]
    summary = search.log_scan_summary(exports).first()
    assert (summary.records, summary.header_columns, summary.ragged_records, summary.event_columns) == (3, 4, 1, ["event_name", "#event_name"])


def _bodies(spark, tables):
    return {r.file_id: r.body for r in spark.read.parquet(f"{tables}/log_exports.parquet").collect()}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_find_ids_matches_brute_force(spark, data_root, which):
    tables = f"{data_root}/{which}"
    cells = log_jobs.log_cells(spark, tables)
    assert_same_rows(spark_rows(log_jobs.find_ids(spark, tables)), _hits(cells, IDS))
    assert_same_rows(spark_rows(log_jobs.find_ids_by_file(spark, tables)), _hits(cells, IDS, per_file=True))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_find_registered_ids_matches_brute_force(spark, data_root, which):
    tables = f"{data_root}/{which}"
    reg = spark.read.parquet(f"{tables}/user_reg.parquet")
    ids = sorted({r.lcm_id for r in reg.where(F.col("country_name") == log_jobs.SEARCH_COUNTRY).collect() if r.lcm_id})
    assert_same_rows(spark_rows(log_jobs.find_registered_ids(spark, tables)), _hits(log_jobs.log_cells(spark, tables), ids))


def test_join_and_inline_matching_agree(spark, data_root):
    exports = spark.read.parquet(f"{data_root}/sf0.01/log_exports.parquet")
    ids = ["50000000011", "50000001", "qa_bot", "0000001", "friend", "nowhere"]
    frame = spark.createDataFrame([(i,) for i in [*ids, *ids, "", None]], "target_id string")
    assert sorted(spark_rows(search.find_ids(exports, ids))) == sorted(spark_rows(search.find_ids(exports, frame)))


def test_latest_file_and_seek(spark, data_root):
    tables = f"{data_root}/sf0.01"
    exports = spark.read.parquet(f"{tables}/log_exports.parquet")
    latest = log_jobs.latest_log_file(spark, tables).first()
    scan, hits = search.log_seek(exports, IDS)
    assert scan.first().file_id == latest.file_id
    cells = search.log_cells(exports.where(F.col("file_id") == latest.file_id))
    assert_same_rows(spark_rows(hits), _hits(cells, IDS))


def test_envelope_aliases(spark):
    rows = [
        (1, "t", '{"data": {"header": ["user_id", "n"], "rows": [["u1", 3], ["u2", null]]}}'),
        (2, "t", '{"columns": ["user_id", "n"], "list": [["u3", 5]]}'),
        (3, "t", '{"headers": ["user_id", "n"], "results": []}'),
        (4, "t", '{"header": ["a"], "rows": [["x"]'),
    ]
    df = spark.createDataFrame(rows, "envelope_id long, task_name string, payload string")
    cells = spark_rows(envelopes.flatten_envelopes(df).where("col_no = 1"))
    assert sorted(cells) == [(1, "t", 0, 1, "n", "3"), (1, "t", 1, 1, "n", None), (2, "t", 0, 1, "n", "5")]
    assert [r.envelope_id for r in envelopes.quarantined_envelopes(df).collect()] == [4]


def test_envelopes_are_read_exactly(spark):
    # Made-up responses.
    rows = [
        (1, "t", '{"header": ["old"], "header": ["a", "b"], "rows": [[12.50, 1e5], [-0, 12345678901234567890.10]]}'),
        (2, "t", '{"header": ["a"], "rows": [["x"]]} trailing'),
        (3, "t", '{"data": "{\\"header\\": [\\"no\\"], \\"rows\\": [[1]]}", "header": ["a"], "rows": [[true], [[1.0, "é"]], ["\\ud800"]]}'),
        (4, "t", '{"header": ["a"], "rows": [[NaN]]}'),
        (5, "t", "[1]"),
        (6, "t", None),
        (7, "t", ""),
    ]
    df = spark.createDataFrame(rows, "envelope_id long, task_name string, payload string")
    cells = {(r.envelope_id, r.row_no, r.column_name): r.value for r in envelopes.flatten_envelopes(df).collect()}
    assert cells == {
        (1, 0, "a"): "12.50", (1, 0, "b"): "1e5", (1, 1, "a"): "-0", (1, 1, "b"): "12345678901234567890.10",
        (3, 0, "a"): "true", (3, 1, "a"): '[1.0, "\\u00e9"]', (3, 2, "a"): "?",
    }
    assert sorted(r.envelope_id for r in envelopes.quarantined_envelopes(df).collect()) == [2, 4, 6, 7]


def test_latest_envelope_of_each_task_is_written(spark, tmp_path):
    def response(*cells):
        return json.dumps({"header": ["a", "b"], "rows": [list(c) for c in cells]})

    rows = [
        (1, "t", 2, response(["old", 1])), (2, "t", 3, response(["tie", 1])), (3, "t", 3, response(["x,y", None], ["short"])),
        (4, "t", 4, '{"header": ["a"], "rows": []}'), (5, "u", 1, "broken"),
    ]
    df = spark.createDataFrame(rows, "envelope_id long, task_name string, fetched_at int, payload string")
    chosen = envelopes.latest_usable_envelopes(df)
    assert [tuple(r) for r in chosen.collect()] == [("t", 3, 2, 2)]
    envelopes.write_envelope_tables(df, chosen, str(tmp_path / "out"), "now")
    files = list((tmp_path / "out").glob("table=*/*.txt"))
    assert [f.parent.name for f in files] == ["table=t_now"]
    assert files[0].read_text("utf-8-sig") == 'a,b\n"x,y",\nshort,\n'


def test_export_folder_reads_like_the_table(spark, sf001, tmp_path):
    table = spark.read.parquet(f"{sf001}/log_exports.parquet").collect()
    # Files named with upper- and mixed-case extensions, in nested folders; one non-CSV file is ignored.
    for i, r in enumerate(table):
        folder = tmp_path / "exports" / f"d{i}"
        folder.mkdir(parents=True)
        (folder / f"export_{i}.{['CSV', 'Csv', 'csv'][i % 3]}").write_bytes(r.body.encode("utf-8"))
    (tmp_path / "exports" / "notes.txt").write_text("uid,event_name\nqa_bot_7f3e,login\n")
    from cohortlab.sources.csv_exports import read_export_folder

    files = read_export_folder(spark, str(tmp_path / "exports"))
    assert files.count() == len(table)
    from_folder = spark_rows(search.find_ids(files, IDS))
    from_table = spark_rows(log_jobs.find_ids(spark, sf001))
    assert sorted(from_folder) == sorted(from_table)


def test_identifier_table_with_mixed_lengths(spark, sf001):
    exports = spark.read.parquet(f"{sf001}/log_exports.parquet")
    ids = ["7", "qa", "login", "50000000011"] + [f"5000000{i:04d}" for i in range(12, 92)]
    frame = spark.createDataFrame([(i,) for i in ids], "target_id string")
    got = spark_rows(search.find_ids(exports, frame))
    assert_same_rows(got, _hits(search.log_cells(exports), ids))


def test_csv_parsing_matches_python_on_generated_files(spark):
    import csv
    import io
    import random

    rng = random.Random(11)
    # Made-up cells mixing separators, quotes, line breaks, spaces and Chinese text.
    alphabet = ['a', 'b', '1', ',', '"', '\n', '\r\n', ' ', '泰', '国', '\t', 'x']
    bodies = []
    for _ in range(40):
        out = io.StringIO()
        writer = csv.writer(out, lineterminator=rng.choice(["\n", "\r\n"]))
        width = rng.randint(1, 5)
        for _ in range(rng.randint(1, 12)):
            row = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 6))) for _ in range(width + rng.randint(0, 1))]
            writer.writerow(row)
        bodies.append(("﻿" if rng.random() < 0.5 else "") + out.getvalue())
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = df.select(F.transform(split_records(without_mark("body")), split_cells).alias("r")).collect()
    for body, row in zip(bodies, got):
        exp = [r for r in csv.reader(io.StringIO(body.lstrip("﻿"), newline="")) if r]
        assert [list(x) for x in row.r] == exp


def test_empty_identifier_table_gives_no_rows(spark):
    frame = spark.createDataFrame([], "target_id string")
    out = search.find_ids(_exports(spark, [SMALL_EXPORT]), frame)
    assert out.columns == ["target_id", "event_name", "column_name", "hits"]
    assert out.count() == 0


def test_only_parts_that_may_be_identifiers_are_joined(spark):
    draw = random.Random(9)
    ids = [str(draw.randrange(10**11, 10**12)) for _ in range(500)] + ["漢字1", "x", "é"]
    texts = ["".join(draw.choice(["é", "漢字", "1", "23", "x", ids[k % 500]]) for _ in range(12)) for k in range(400)] + [None, ""]
    find = candidate_finder(spark.createDataFrame([(i,) for i in ids], "id string"))
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", find("t").alias("parts")).collect()
    false = 0
    for r in got:
        true = {i for i in ids if i in (r.t or "")}
        assert true <= set(r.parts) and len(r.parts) == len(set(r.parts))
        false += len(set(r.parts) - true)
    assert false < 0.02 * sum(len(t or "") for t in texts) * 4
