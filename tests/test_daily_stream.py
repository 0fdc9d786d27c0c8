"""Daily active accounts from a stream: late and future rows, restarts and repeated batches."""

from __future__ import annotations

import datetime as dt

from cohortlab.streaming.daily_active import DailyActiveStreamPaths, catch_up, read_daily_table, write_batch

SCHEMA = "event_time timestamp_ntz, account_id string, pay_amount double"


def events(spark, *rows):
    return spark.createDataFrame([(dt.datetime.fromisoformat(t), account, pay) for t, account, pay in rows], SCHEMA)


def table(rows):
    return {str(r.event_date): (r.dau, r.events, r.pay_total) for r in rows.collect()}


def test_rows_count_on_their_date_however_late_or_early(spark, tmp_path):
    landing, paths = str(tmp_path / "landing"), DailyActiveStreamPaths.under(str(tmp_path / "stream"))
    events(spark, ("2025-03-02 10:00:00", "a", 1.0), ("2030-01-01 00:00:00", "b", None)).write.parquet(landing)
    assert table(catch_up(spark, landing, SCHEMA, paths)) == {"2025-03-02": (1, 1, 1.0), "2030-01-01": (1, 1, None)}

    late = [("2025-03-02 23:59:59", "a", 2.0), ("2025-03-02 00:00:00", None, None), ("2025-01-31 08:00:00", "c", 4.0), ("2025-03-03 08:00:00", "c", None)]
    events(spark, *late).write.mode("append").parquet(landing)
    expected = {"2025-01-31": (1, 1, 4.0), "2025-03-02": (1, 3, 3.0), "2025-03-03": (1, 1, None), "2030-01-01": (1, 1, None)}
    assert table(catch_up(spark, landing, SCHEMA, paths)) == expected
    assert table(catch_up(spark, landing, SCHEMA, paths)) == expected


def test_a_repeated_batch_counts_once(spark, tmp_path):
    paths = DailyActiveStreamPaths.under(str(tmp_path))
    first = events(spark, ("2025-03-02 10:00:00", "a", 1.0), ("2025-03-02 11:00:00", "b", 1.0))
    second = events(spark, ("2025-03-02 12:00:00", "a", 1.0))
    for number, batch in ((0, first), (0, first), (1, second), (1, second)):
        write_batch(batch, number, paths)
    assert table(read_daily_table(spark, paths)) == {"2025-03-02": (2, 3, 3.0)}
