"""cohortlab: player and product activity analytics on Spark.

The library turns raw activity tables, event logs, hand-made model inputs and
CSV exports into reports: monthly active users and their composition,
cohort retention, LTV projections with break-even targets, MAU forecasts,
identifier searches over logs, and file exports. Every job is a chain of
DataFrame transformations, so one Spark job covers every segment of the data.

Sub-packages:

* ``functions`` - Column expressions shared by the jobs (day keys, number
  and date parsing, status priority, CSV text handling).
* ``sources`` - table loading, CSV exports held as text, saved JSON query
  responses, SQL text and JDBC reads.
* ``operators`` - the DataFrame -> DataFrame jobs.
* ``sinks`` - file writers (CSV, TSV, JSON) for reports.
* ``plans`` - ready-made jobs over a folder of tables, one per report.
* ``streaming`` - Structured Streaming versions of the daily activity and
  log search jobs.
"""

__version__ = "0.1.0"
