"""Periodic runs against trying every period at every place."""

from __future__ import annotations

import random

import pytest

from cohortlab.llm import jobs, repeated_runs
from cohortlab.llm.text import word_hashes


def brute_runs(words, least, times):
    found = {}
    for period in range(1, len(words)):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(least, times * period):
                found.setdefault((start, end + period - start), period)
            start = max(end, start + 1)
    return sorted((a, length, period) for (a, length), period in found.items())


def test_runs_match_brute_force():
    draw = random.Random(11)
    for _ in range(1500):
        words = [draw.randrange(draw.choice([1, 2, 3])) for _ in range(draw.randrange(50))]
        if words and draw.random() < 0.6:
            start, period = draw.randrange(len(words)), draw.randrange(1, 8)
            words = [words[i if i < start else start + (i - start) % period] for i in range(len(words))]
        hashes = word_hashes([str(w).encode() for w in words])
        for least, times in ((6, 4), (4, 3), (9, 3)):
            assert repeated_runs.find_runs(hashes, least, times) == brute_runs(words, least, times), words


def test_long_texts_take_time_in_proportion():
    hashes = word_hashes([str(k % 700).encode() for k in range(300_000)])
    assert repeated_runs.find_runs(hashes) == [(0, 300_000, 700)]


def test_fewer_than_three_periods_are_refused():
    with pytest.raises(ValueError):
        repeated_runs.find_runs(word_hashes([b"a"]), 6, 2)


def test_texts_keep_one_period_of_each_run(spark):
    rows = [
        (1, "Start buy now buy\nnow buy now buy now end", "x"), (2, None, "x"), (3, " ", "x"), (None, "la " * 9, "x"), (3, "no  run\there", "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = {(r.doc_id, r.collapsed): [tuple(x) for x in r.runs] for r in repeated_runs.repeated_runs(docs).collect()}
    assert got == {(1, "Start buy now end"): [(1, 8, 2)], (2, ""): [], (3, ""): [], (None, "la"): [(0, 9, 1)], (3, "no run here"): []}
    best = {r.doc_id: (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in jobs.periodic_runs(docs).collect()}
    assert best[1] == (1, 1, 8, 2, 4000) and best[None] == (1, 0, 9, 1, 9000) and best[2] == (0, None, None, None, None)
    assert repeated_runs.repeated_runs(docs.limit(0)).collect() == []
