"""Identities, sessions and the funnel on small tables made up for the test."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import Observation
from pyspark.sql import functions as F

from cohortlab.operators import players

START = datetime(2025, 1, 1)
EVENTS = "user_id long, account_id string, event_name string, event_time timestamp_ntz"


def test_ids_used_together_are_one_player(spark):
    draw = random.Random(8)
    rows = [(draw.randrange(300), f"a{draw.randrange(260)}" if draw.random() < 0.8 else None) for _ in range(330)]
    # A long chain, an account that many users share, a pure guest.
    rows += [(1000 + (k + 1) // 2, f"c{k // 2}") for k in range(80)] + [(k, "shared") for k in range(2000, 2200)] + [(5000, None)]
    owner = {u: u for u, _ in rows}
    users: dict = {}
    for user, account in rows:
        if account is not None:
            users.setdefault(account, set()).add(user)
    changed = True
    while changed:
        changed = False
        for group in users.values():
            least = min(owner[u] for u in group)
            changed |= any(owner[u] != least for u in group)
            owner.update(dict.fromkeys(group, least))
    accounts: dict = {}
    for account, group in users.items():
        accounts.setdefault(owner[min(group)], set()).add(account)
    expected = {(u, a): (owner[u], len(accounts.get(owner[u], ()))) for u, a in rows}
    events = spark.createDataFrame([(u, a, "login", START + timedelta(hours=k % 7)) for k, (u, a) in enumerate(rows + rows[:50])], EVENTS)
    got = players.map_identities(events).collect()
    assert len(got) == len(expected)
    assert {(r.user_id, r.account_id): (r.player_id, r.player_accounts) for r in got} == expected
    assert players.map_identities(events.limit(0)).collect() == []


def test_sessions_pass_midnight_and_end_after_half_an_hour(spark):
    minutes = {"a": [1430, 1445, 1475, 1505.5], "b": [0, 0, 31], "c": [30 * k for k in range(100)]}
    rows = [(1, account, "login", START + timedelta(minutes=m)) for account, times in minutes.items() for m in times] + [(2, None, "login", START)]
    registered = spark.createDataFrame([("a", 20250101, "X"), ("a", 20250102, "Y"), ("b", 20250101, None)], "lcm_id string, day int, country_name string")
    got = players.playtime(spark.createDataFrame(rows, EVENTS), registered).collect()
    found = sorted((str(r.session_date), r.country_name or "", r.players, r.sessions, r.play_seconds, r.longest_seconds) for r in got)
    assert found == [
        ("2025-01-01", "", 2, 3, 99 * 1800.0, 99 * 1800.0),
        ("2025-01-01", "X", 1, 1, 45 * 60.0, 45 * 60.0),
        ("2025-01-02", "X", 1, 1, 0.0, 0.0),
    ]


def test_busy_accounts_are_shuffled_as_a_few_rows_a_day(spark, monkeypatch):
    rows = spark.range(0, 200_000, 1, 4).selectExpr(
        "1L user_id", "'a' account_id", "'login' event_name", "timestamp_ntz'2025-01-01' + make_dt_interval(0, 0, 0, id * 0.8) event_time"
    )
    registered = spark.createDataFrame([], "lcm_id string, day int, country_name string")
    seen, sessions = Observation(), players._sessions
    monkeypatch.setattr(players, "_sessions", lambda stretches: sessions(stretches.observe(seen, F.count(F.lit(1)).alias("rows"))))
    got = players.playtime(rows, registered).collect()
    assert [(str(r.session_date), r.sessions, r.play_seconds) for r in got] == [("2025-01-01", 1, 199_999 * 0.8)]
    assert seen.get["rows"] <= 2 * 48
