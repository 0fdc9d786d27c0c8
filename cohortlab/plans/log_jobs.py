"""Log search jobs over the CSV exports (``log_exports``) and the event log.

The identifiers are those of the standing search task: the load-test
account, one game account, one tracking-id fragment and one id that should
not occur.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import search
from cohortlab.session import materialize, new_output_dir
from cohortlab.sinks.files import export_result
from cohortlab.sources.csv_ranges import read_log_records
from cohortlab.sources.tables import load_table

SEARCH_IDS = ("qa_bot_7f3e", "50000000011", "500000001", "99999999999")
# Country whose registered players are searched for: Japan.
SEARCH_COUNTRY = "日本"


def _exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "log_exports")


def find_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits of the search identifiers over all exports, with NOT FOUND rows."""
    return search.find_ids(_exports(spark, tables_dir), SEARCH_IDS)


def find_ids_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits of the search identifiers per export file."""
    return search.find_ids_by_file(_exports(spark, tables_dir), SEARCH_IDS)


def find_registered_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits of every player registered in Japan over all exports."""
    reg = load_table(spark, tables_dir, "user_reg")
    ids = reg.where(F.col("country_name") == SEARCH_COUNTRY).select(F.col("lcm_id").alias("target_id")).distinct()
    return search.find_ids(_exports(spark, tables_dir), ids)


def find_ids_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits of the search identifiers in the event log's text cells."""
    return search.find_ids_in_events(load_table(spark, tables_dir, "event_log"), SEARCH_IDS)


def log_seek(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits of the search identifiers in the newest CSV export, by descending count.

    The chosen file's name and the number of data records scanned are written
    as a one-row CSV report, ``log_seek_scan``, under the shared folder.
    """
    scan, hits = search.log_seek(_exports(spark, tables_dir), SEARCH_IDS)
    export_result(scan, new_output_dir(spark, "log_seek"), "log_seek_scan", ["csv"])
    return hits


def search_log(spark: SparkSession, log: str) -> DataFrame:
    """Hits of the search identifiers in one CSV log of any size, with the number of records scanned.

    The log's name and that number are also written as a one-row CSV report,
    ``log_search``, under the shared folder.
    """
    hits = materialize(search.find_ids_in_log(read_log_records(spark, log), SEARCH_IDS))
    scan = hits.select(F.lit(log.rstrip("/").rpartition("/")[2]).alias("log_name"), "records_scanned").limit(1)
    export_result(scan, new_output_dir(spark, "search_log"), "log_search", ["csv"])
    return hits


def latest_log_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest CSV export."""
    return search.latest_csv_file(_exports(spark, tables_dir))


def log_scan_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, header width, ragged records and event columns per export."""
    return search.log_scan_summary(_exports(spark, tables_dir))


def log_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-empty cell of every export, labelled."""
    return search.log_cells(_exports(spark, tables_dir))


# --- DuckDB statements of what the jobs return (tables as views under their names) ---

# Identifier hits in the event log's text cells, with NOT FOUND rows.
FIND_IDS_TABLE_SQL = r"""
WITH ids(target_id) AS (VALUES ('qa_bot_7f3e'), ('50000000011'), ('500000001'), ('99999999999')),
cells AS (
  SELECT CASE WHEN regexp_matches(e.event_name, '\S') THEN e.event_name ELSE 'Unknown' END AS event_name,
         c.column_name, c.cell
  FROM event_log e,
       LATERAL (VALUES ('user_id', CAST(e.user_id AS VARCHAR)), ('account_id', e.account_id),
                       ('event_name', e.event_name), ('props', e.props)) AS c(column_name, cell)
  WHERE c.cell IS NOT NULL AND c.cell <> ''),
hits AS (
  SELECT ids.target_id, cells.event_name, cells.column_name, COUNT(*) AS hits
  FROM cells JOIN ids ON contains(cells.cell, ids.target_id)
  GROUP BY 1, 2, 3)
SELECT * FROM hits
UNION ALL
SELECT target_id, 'NOT FOUND', '-', 0 FROM ids WHERE target_id NOT IN (SELECT target_id FROM hits)
"""

# The newest CSV export, ties to the smallest path.
LATEST_LOG_FILE_SQL = """
SELECT file_id, path, modified_at FROM log_exports
WHERE lower(path) LIKE '%.csv'
ORDER BY modified_at DESC, path ASC
LIMIT 1
"""
