"""Exports, report tasks, previews, sketches and exact percentages."""

from __future__ import annotations

import glob
import os

import tempfile

import pytest
from pyspark.sql import functions as F

from cohortlab.functions.csvtext import csv_line
from cohortlab.functions.numbers import half_up_percent
from cohortlab.plans import activity_reports, export_jobs
from cohortlab.sinks.files import export_result, read_csv_report, read_json_report, write_csv, write_json
from cohortlab.sources import envelopes as env
from cohortlab.sources.tables import WAREHOUSE_TABLES
from compare import assert_same_rows, spark_rows


def test_half_up_percent_is_exact(spark):
    cases = [(1, 3), (2, 3), (1, 8), (1, 200), (1, 400), (3, 400), (0, 7), (7, 7), (66667, 200000)]
    df = spark.createDataFrame(cases, "p long, w long")
    got = [r.v for r in df.select(half_up_percent("p", "w").alias("v")).collect()]
    from decimal import ROUND_HALF_UP, Decimal

    exp = [float((Decimal(100 * p) / Decimal(w)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) for p, w in cases]
    assert got == exp


def test_round_trips_keep_text(spark, tmp_path):
    # Made-up cells with quotes, separators, line breaks, spaces, Chinese text, empty text and NULL.
    rows = [("a", "", None, " 0.2 ", 'q"x', "泰国"), ("b", "x,y", "l1\nl2", "\t", "t\tab", None)]
    df = spark.createDataFrame(rows, "k string, e string, n string, s string, q string, c string")
    schema = "k string, e string, n string, s string, q string, c string"
    for sep in (",", "\t"):
        path = str(tmp_path / f"out{ord(sep)}")
        write_csv(df, path, sep=sep)
        first = sorted(glob.glob(os.path.join(path, "part-*")))[0]
        with open(first, "rb") as fh:
            assert fh.read(3) == b"\xef\xbb\xbf"
        assert sorted(spark_rows(read_csv_report(spark, path, sep, schema))) == sorted(rows, key=lambda r: r[0])
    path = str(tmp_path / "json")
    write_json(df, path)
    text = "".join(open(f, encoding="utf-8").read() for f in glob.glob(os.path.join(path, "part-*")))
    assert "泰国" in text and '"n":null' in text
    assert sorted(spark_rows(read_json_report(spark, path, schema))) == sorted(rows, key=lambda r: r[0])


def test_csv_line_quotes_only_what_needs_it(spark):
    df = spark.createDataFrame([(["a", "b,c", 'd"e', None, "x\ny"],)], "cells array<string>")
    assert df.select(csv_line(F.col("cells")).alias("l")).first().l == 'a,"b,c","d""e",,"x\ny"'


def test_export_result_statuses(spark, tmp_path):
    df = spark.range(5).withColumnRenamed("id", "n")
    recs = export_result(df, str(tmp_path), "demo", ["csv", " TSV", "json", "xlsx", "CSV", "txt"], stamp="20250101_000000")
    assert [(r.format, r.status, r.rows) for r in recs] == [
        ("csv", "written", 5), ("tsv", "written", 5), ("json", "written", 5), ("xlsx", "skipped", None), ("txt", "written", 5)
    ]
    assert recs[0].path.endswith("demo_20250101_000000.csv")
    assert recs[0].columns == 1 and recs[3].columns is None


def test_export_multi_and_query(spark, sf001):
    multi = {r.format: (r.status, r.rows) for r in export_jobs.export_multi(spark, sf001).collect()}
    n = activity_reports.active_users_by_country(spark, sf001).count()
    assert multi == {"csv": ("written", n), "tsv": ("written", n), "json": ("written", n), "xlsx": ("skipped", None), "txt": ("written", n)}
    q = {r.format: r.rows for r in export_jobs.export_query(spark, sf001).collect()}
    assert q == {f: activity_reports.monthly_composition(spark, sf001).count() for f in ("csv", "tsv", "json")}


def test_export_query_files_read_back(spark, sf001, tmp_path):
    from cohortlab.sources.sql import run_query
    from cohortlab.sources.tables import register_tables

    register_tables(spark, sf001, ["daily_user_info"])
    result = run_query(spark, export_jobs.COMPOSITION_SQL)
    recs = export_result(result, str(tmp_path), "composition", ["csv", "tsv", "json"])
    expected = spark_rows(activity_reports.monthly_composition(spark, sf001))
    schema = "month string, nuu long, ruu long, ouu long, mau long"
    for r in recs:
        back = read_json_report(spark, r.path, schema) if r.format == "json" else read_csv_report(
            spark, r.path, "," if r.format == "csv" else "\t", schema)
        assert back.columns == ["month", "nuu", "ruu", "ouu", "mau"]
        assert_same_rows(spark_rows(back), expected)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_run_fetch_tasks(spark, data_root, which):
    tables = f"{data_root}/{which}"
    out = {(r.name, r.format): (r.status, r.rows) for r in export_jobs.run_fetch_tasks(spark, tables).collect()}
    tasks = spark.read.parquet(f"{tables}/fetch_tasks.parquet").collect()
    expected_keys = {(t.name, f.strip().lower()) for t in tasks if not t.paused for f in t.formats}
    assert set(out) == expected_keys
    active = {t.name for t in tasks if not t.paused}
    for t in tasks:
        if t.paused and t.name not in active:
            assert all(k[0] != t.name for k in out)
    assert out[("broken_query", "csv")] == ("failed", None)
    assert out[("kpi_summary", "csv")] == ("failed", None)
    assert out[("country_activity_h2", "xlsx")] == ("unsupported", out[("country_activity_h2", "csv")][1])
    assert out[("cte_ping", "parquet")] == ("unsupported", 1)
    assert out[("ping", "csv")] == ("written", 1)
    assert out[("mau_main_app", "csv")][1] == activity_reports.monthly_active_users(spark, tables).count()


def test_a_task_that_fails_while_running_stops_no_other(spark):
    tables = tempfile.mkdtemp(prefix="run-")
    tasks = [("bad", "SELECT raise_error('made up') AS x", ["csv", "xlsx"]), ("good", "SELECT 1 AS x", ["csv"])]
    rows = [(name, "e", None, sql, None, formats, None, False) for name, sql, formats in tasks]
    schema = "name string, engine string, region string, sql string, file string, formats array<string>, mailto string, paused boolean"
    spark.createDataFrame(rows, schema).write.parquet(f"{tables}/fetch_tasks.parquet")
    for name in WAREHOUSE_TABLES:
        if name != "fetch_tasks":
            spark.range(1).write.parquet(f"{tables}/{name}.parquet")
    got = sorted(tuple(r) for r in export_jobs.run_fetch_tasks(spark, tables).collect())
    assert got == [("bad", "csv", "failed", None), ("bad", "xlsx", "failed", None), ("good", "csv", "written", 1)]


def test_envelope_report_export(spark, sf001):
    chosen = export_jobs.envelope_report_export(spark, sf001).collect()
    assert chosen and all(r.rows > 0 and r.header_columns > 0 for r in chosen)
    assert len({r.task_name for r in chosen}) == len(chosen)


def test_preview_rows(spark, sf001):
    preview = export_jobs.preview_rows(spark, sf001)
    table = spark.read.parquet(f"{sf001}/event_log.parquet")
    assert preview.columns == table.columns[:10]
    rows = spark_rows(preview)
    assert len(rows) == 10
    assert preview.subtract(table).count() == 0


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_approximate_counts_within_bound(spark, data_root, which):
    tables = f"{data_root}/{which}"
    approx = {(r.app_id, r.month): r.mau_estimate for r in activity_reports.approx_monthly_active_users(spark, tables).collect()}
    daily = spark.read.parquet(f"{tables}/daily_user_info.parquet").where(F.col("is_water") == "不是水")
    exact = {(r.app_id, r.month): r.n for r in daily.groupBy(
        "app_id", F.substring(F.col("day").cast("string"), 1, 6).alias("month")).agg(F.count_distinct("lcm_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n, k
    estimates = {(r.month, r.country_name): r.users_estimate for r in activity_reports.approx_active_users_by_country(spark, tables).collect()}
    activity = spark.read.parquet(f"{tables}/user_active.parquet")
    registered = spark.read.parquet(f"{tables}/user_reg.parquet").select("lcm_id", "country_name")
    joined = activity.withColumn("month", F.substring(F.col("day").cast("string"), 1, 6)).join(registered, "lcm_id", "left")
    counts = joined.groupBy("month", "country_name").agg(F.count_distinct("lcm_id").alias("n")).collect()
    assert set(estimates) == {(r.month, r.country_name) for r in counts}
    assert all(abs(estimates[(r.month, r.country_name)] - r.n) <= 0.05 * r.n for r in counts)


def test_double_quoted_identifiers(spark, sf001):
    from cohortlab.sources.sql import run_query

    spark.read.parquet(f"{sf001}/event_log.parquet").selectExpr(
        "user_id AS `#user_id`", "event_name AS `#event_name`").createOrReplaceTempView("v_events")
    ansi = run_query(spark, 'SELECT "#user_id" FROM v_events LIMIT 1', double_quoted_identifiers=True)
    assert dict(ansi.dtypes)["#user_id"] == "bigint"
    literal = run_query(spark, 'SELECT "#user_id" AS x FROM v_events LIMIT 1')
    assert literal.first().x == "#user_id"


def test_csv_type_inference(spark, tmp_path):
    df = spark.createDataFrame([(1, 2.5, "a")], "i int, d double, s string")
    write_csv(df, str(tmp_path / "t"))
    back = read_csv_report(spark, str(tmp_path / "t"), infer_types=True)
    assert dict(back.dtypes) == {"i": "int", "d": "double", "s": "string"}


def test_deeply_nested_cells_and_payloads(spark):
    nested = "[" * 2000 + "1e1" + "]" * 2000
    payloads = [
        '{"header": ["a"], "rows": [[%s], [{"k": [1.50, null]}]]}' % nested,
        '{"header": ["a"], "rows": [[%s]]}' % ("[" * 100_000 + "]" * 100_000),
        '{"header": ["a"], "rows": [["x"]]}',
    ]
    frame = spark.createDataFrame([(k, "t", p) for k, p in enumerate(payloads)], "envelope_id long, task_name string, payload string")
    assert sorted((r.envelope_id, r.row_no, r.value) for r in env.flatten_envelopes(frame).collect()) == [(0, 0, nested), (0, 1, '{"k": [1.50, null]}'), (2, 0, "x")]
    assert [r.envelope_id for r in env.quarantined_envelopes(frame).collect()] == [1]


def test_results_known_to_be_empty_are_written(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    for k, result in enumerate((spark.sql("SELECT 1 AS x WHERE false"), spark.range(5).where("id > 9"), spark.createDataFrame([], "x int"))):
        records = export_result(result, f"{folder}/{k}", "empty", ["csv", "json"])
        assert [(r.status, r.rows) for r in records] == [("written", 0), ("written", 0)]
        assert export_result(result, f"{folder}/{k}", "one", ["tsv"])[0].rows == 0
