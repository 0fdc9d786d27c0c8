"""Sequences of packed documents: whole contents, close fit, and the pattern solver."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from cohortlab.llm import packing


def reference_ids(texts):
    """Ids of each text and the end, by a tokenizer library."""
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found.encode_special_tokens = True
    return [e.ids + [1] for e in found.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_every_token_lies_in_one_place_and_sequences_are_nearly_full(spark):
    draw = random.Random(4)
    texts = [" ".join(draw.choice(["gold", "silver,", "naïve", "x1", "\n\n", "  ", "漢字"]) for _ in range(draw.randrange(1, 90))) for _ in range(300)]
    texts += [None, "", " ", "one", texts[0], "long " * 3000]
    rows = [(k if k % 50 else None, t, "extra") for k, t in enumerate(texts)]
    got = packing.packed_sequences(spark.createDataFrame(rows, "doc_id long, text string, length string"), capacity=128, end=1).collect()

    expected = reference_ids(texts)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in got:
        ids = np.frombuffer(r.token_ids, "<u4").tolist()
        assert len(ids) == r.length > 0
        by_doc[r.doc_id].append((r.start, ids, r.doc_tokens))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    named = {k: sum((p[1] for p in sorted(v)), []) for k, v in by_doc.items() if k is not None}
    assert named == {r[0]: ids for r, ids in zip(rows, expected, strict=True) if r[0] is not None}
    assert all(sum(len(p[1]) for p in v) == v[0][2] for k, v in by_doc.items() if k is not None)
    assert sum(r.length for r in got) == sum(map(len, expected))

    padding = 0
    for places in by_sequence.values():
        filled = 0
        for offset, length in sorted(places):
            assert offset == filled
            filled += length
        assert filled <= 128
        padding += 128 - filled if filled & (filled - 1) else 0
    assert padding <= 0.01 * sum(map(len, expected))


def test_empty_table(spark):
    assert packing.packed_sequences(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_plans_use_all_pieces_and_few_sequences():
    draw = np.random.default_rng(3)
    for pieces, spread in ((5000, 100), (300, 100), (40, 30), (1, 5)):
        sizes, demand = np.unique(draw.integers(1, spread, pieces), return_counts=True)
        plan = packing.plan_patterns(sizes, demand, 128)
        assert (sum(t * p for p, t in zip(plan.patterns, plan.times, strict=True)) == demand).all()
        assert all(p @ sizes <= 128 for p in plan.patterns)
        assert sum(plan.times) <= packing.pattern_program(sizes, demand, 128)[1].sum() + 1


def test_prices_find_patterns_that_filling_up_misses():
    # Three pieces of 34 leave 26 unused, two leave room for 60: only mixing both ways needs no more than 40 sequences.
    sizes, demand = np.array([20, 34, 46]), np.array([40, 40, 40])
    patterns, used = packing.pattern_program(sizes, demand, 100)
    assert np.isclose(used.sum(), 40, rtol=2e-3)
    assert (used @ patterns >= demand - 1e-6).all()


def test_knapsack_matches_trying_all_patterns():
    draw = np.random.default_rng(8)
    for _ in range(30):
        sizes = np.unique(draw.integers(2, 12, 3))
        worth = draw.random(len(sizes))
        grids = np.meshgrid(*[np.arange(24 // s + 1) for s in sizes], indexing="ij")
        every = np.stack([g.ravel() for g in grids], axis=1)
        best = (every[every @ sizes <= 24] @ worth).max()
        pattern = packing.best_pattern(worth, sizes, 24)
        assert pattern @ sizes <= 24 and np.isclose(pattern @ worth, best)
