"""Near-duplicate texts, passages and vectors against brute-force comparison of made-up rows."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from cohortlab.llm import paragraph_dedup, sketch_dedup, stages, vector_dedup, vector_search
from cohortlab.llm.text import likely_in


def smallest_reachable(ids, linked):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_near_duplicates_match_brute_force(spark):
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(6))
    rows = [(k, " ".join(word() for _ in range(80))) for k in range(12)]
    for k in range(12, 60):
        tokens = rows[k % 3][1].split()
        for _ in range(draw.randrange(0, 6)):
            tokens[draw.randrange(80)] = word()
        rows.append((k, " ".join(tokens).upper() if k % 2 else " \n".join(tokens)))
    rows += [(70, None), (71, " "), (72, "one"), (73, "ONE"), (0, rows[0][1])]
    got = sketch_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=2, percent=80).collect()
    sets = {}
    for k, text in rows:
        w = (text or "").lower().split()
        sets[k] = set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} if w else set()
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    label = smallest_reachable(sets, linked)
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got) == sorted((k, len(sets[k]), label[k], label[k] == k) for k, _ in rows)


def test_large_groups_of_near_copies_take_bounded_memory():
    tokens = [str(k) for k in range(100)]
    texts = [" ".join([*tokens[: k % 100], f"new{k}", *tokens[k % 100 + 1 :]]) for k in range(2047)]
    same = [0] * len(texts)
    group = pa.table({"id": range(len(texts)), "text": texts, "own": same, "low": same, "high": same})
    tracemalloc.start()
    links = sketch_dedup.confirm(2, 80)(group)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert links["b"].to_pylist() == list(range(1, len(texts))) and set(links["a"].to_pylist()) == {0}
    assert most < 70e6


def test_links_between_parts_match_brute_force():
    draw = np.random.default_rng(3)
    sets = [np.unique(np.r_[np.arange(20) + 100 * draw.integers(60), draw.integers(10_000, 20_000, size=draw.integers(4))]).astype(np.uint64) for _ in range(300)]
    side = draw.integers(2, size=len(sets))
    near = lambda a, b: 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b]))
    linked = [(a, b) for a in range(len(sets)) for b in range(a + 1, len(sets)) if near(a, b)]
    for sides, pairs in ((None, linked), (side, [(a, b) for a, b in linked if side[a] != side[b]])):
        label = smallest_reachable(range(len(sets)), pairs)
        assert sketch_dedup.first_linked(sets, 80, sides).tolist() == [label[k] for k in range(len(sets))]


def test_different_texts_under_one_id_are_all_kept(spark):
    rows = [(1, "one text about apples"), (1, "another text about pears"), (1, "one text about apples"), (2, "a third text of its own")]
    kept = stages.without_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r.doc_id, r.text) for r in kept) == sorted(set(rows))


def test_sketch_coordinates_agree_as_often_as_sets_do():
    draw = np.random.default_rng(2)
    shared = []
    for _ in range(200):
        x = draw.integers(1 << 60, size=150).astype(np.uint64)
        shared.append((sketch_dedup.sketch(x[:120], 96) == sketch_dedup.sketch(x[30:], 96)).mean())
    assert abs(np.mean(shared) - 90 / 150) < 0.02
    assert (sketch_dedup.sketch(np.array([7], np.uint64), 96) < np.iinfo(np.uint64).max).all()


def test_passages_in_the_middle_of_other_text_are_found_and_cut(spark):
    draw = random.Random(9)
    text = lambda n: " ".join("".join(draw.choice("abcdefgh") for _ in range(6)) for _ in range(n))
    passage, short = text(70), text(15)
    rows = [(k, f"{text(40)} {passage} {text(30)}\n{short}") for k in range(1, 9)] + [(20, text(300)), (21, None), (22, "")]
    got = {r.doc_id: r for r in paragraph_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert set(got) == set(range(2, 9))
    for key, value in rows[1:8]:
        assert got[key].first_doc_ids == [1] and got[key].starts == [40] and got[key].ends == [110]
        left = paragraph_dedup.without_passages(value, got[key].starts, got[key].ends)
        assert left.split() == value.split()[:40] + value.split()[110:]


def test_every_passage_of_50_words_in_mid_line_is_found(spark):
    draw = random.Random(3)
    text = lambda n: " ".join("".join(draw.choice("abcdefgh") for _ in range(12)) for _ in range(n))
    rows, expected = [], {}
    for k in range(0, 600, 2):
        passage, start = text(50 + k % 31), draw.randrange(10, 60)
        rows += [(k, f"{text(draw.randrange(10, 60))} {passage} {text(30)}"), (k + 1, f"{text(start)} {passage} {text(30)}")]
        expected[k + 1] = ([k], [start], [start + 50 + k % 31])
    got = paragraph_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.first_doc_ids, r.starts, r.ends) for r in got} == expected


def test_likely_keys_include_all_keys(spark):
    keys = spark.range(-500, 500).selectExpr("xxhash64(id) as k")
    others = spark.range(1000, 11000).selectExpr("xxhash64(id) as k")
    likely = likely_in(keys)
    assert keys.where(likely("k")).count() == 1000 and others.where(likely("k")).count() < 1000
    assert others.where(likely_in(keys.limit(0))("k")).count() == 0


def brute_repeats(texts, least):
    """Words of each document that lie in ``least`` words which an earlier one has."""
    seen, out = {}, {}
    for doc, text in sorted(texts):
        tokens = text.split()
        runs = [tuple(tokens[k : k + least]) for k in range(len(tokens) - least + 1)]
        out[doc] = {w for k, r in enumerate(runs) if seen.get(r, doc) < doc for w in range(k, k + least)}
        for r in runs:
            seen.setdefault(r, doc)
    return out


def test_passages_spread_over_earlier_documents_match_brute_force(spark):
    draw = random.Random(5)
    text = lambda n: " ".join("".join(draw.choice("abcdefgh") for _ in range(9)) for _ in range(n))
    texts = []
    for k in range(0, 400, 4):
        passage = text(draw.randrange(60, 90)).split()
        half, part = len(passage) // 2, draw.randrange(10, 60)
        # Two documents hold a half each, one holds some of it, and the last all of it.
        for n, words in enumerate((passage[:half], passage[half:] if k % 8 else passage, passage[:part], passage)):
            texts.append((k + n, f"{text(draw.randrange(40))} {' '.join(words)} {text(draw.randrange(40))}".strip()))
    got = paragraph_dedup.repeated_passages(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    by_doc = dict(texts)
    for r in got:
        for source, a, b in zip(r.first_doc_ids, r.starts, r.ends, strict=True):
            assert source < r.doc_id and " ".join(by_doc[r.doc_id].split()[a:b]) in by_doc[source]
    found = {r.doc_id: {w for a, b in zip(r.starts, r.ends, strict=True) for w in range(a, b)} for r in got}
    assert found == {k: v for k, v in brute_repeats(texts, 50).items() if v}


def test_similar_paragraphs_and_repeated_ids(spark):
    draw = random.Random(6)
    text = lambda n: " ".join("".join(draw.choice("abcdefgh") for _ in range(9)) for _ in range(n))
    line, tail = text(80), text(9)
    changed = " ".join("new" if k == 40 else w for k, w in enumerate(line.split()))
    rows = [(1, line), (2, f"{tail}\n{changed}"), (2, tail), (2, f"{tail}\n{changed}"), (3, line), (4, text(80)), (None, line), (5, None), (6, " ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r.doc_id, r.first_doc_ids, r.starts, r.ends) for r in paragraph_dedup.repeated_passages(docs).collect()]
    assert sorted(got) == [(2, [1], [9], [89]), (3, [1], [0], [80])]
    left = stages.without_repeated_passages(spark, docs, "").collect()
    assert sorted(r.text.strip() for r in left if r.doc_id == 2) == [tail] * 3
    assert paragraph_dedup.repeated_passages(docs.limit(0)).collect() == []


def test_bands_find_nearly_all_paragraphs_at_similarity_four_fifths():
    found = 0
    for k in range(3000):
        # 16 of 20 runs of five words are common to both.
        tokens = [f"{k}.{n}" for n in range(24)]
        one, other = (paragraph_dedup.banded(" ".join(t))[1] for t in (tokens[:22], tokens[2:]))
        assert len(one) == len(other) == paragraph_dedup.BANDS
        found += any(a == b for a, b in zip(one, other, strict=True))
    assert found >= 0.98 * 3000


def vectors(spark):
    draw = np.random.default_rng(4)
    base = draw.standard_normal((40, 16))
    rows = [base[k % 40] + 0.12 * draw.standard_normal(16) * (k >= 40) for k in range(200)]
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(rows)] + [(300, [float(x) for x in rows[0]])]
    odd = [(301, None), (302, [0.0] * 16), (303, [float("nan")] * 16), (304, [None] * 16), (305, [1.0, 2.0]), (306, [])]
    return rows, odd, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")


def test_vector_classes_match_brute_force(spark, monkeypatch):
    rows, odd, df = vectors(spark)
    monkeypatch.setattr(vector_dedup, "MISSED", 1e-7)
    monkeypatch.setattr(vector_dedup, "PART", 20)
    x = np.array([v for _, v in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    ids = [k for k, _ in rows]
    linked = [(ids[i], ids[j]) for i, j in zip(*np.nonzero(np.triu(x @ x.T >= 0.9, 1)))]
    label = smallest_reachable([*ids, *(k for k, _ in odd)], linked)
    links = {k: sum(k in pair for pair in linked) for k in label}
    got = vector_dedup.near_duplicate_vectors(df).collect()
    assert sorted(tuple(r) for r in got) == sorted((k, links[k], label[k], label[k] == k) for k in label)


def test_nearest_vectors_match_brute_force(spark, monkeypatch):
    rows, _, df = vectors(spark)
    monkeypatch.setattr(vector_search, "VECTOR_BLOCK", 60)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 4)
    ids, x = np.array([k for k, _ in rows]), np.array([v for _, v in rows])
    got = {}
    for r in vector_search.nearest_neighbours(df, every=20, k=5).collect():
        got.setdefault(r.query_id, {})[r.rank] = r.vec_id
    hits = 0
    for query in ids[ids % 20 == 0]:
        score = x @ x[ids == query][0]
        order = [int(ids[k]) for k in np.lexsort((ids, -score)) if ids[k] != query][:5]
        assert sorted(got[query]) == [1, 2, 3, 4, 5]
        hits += len(set(order) & set(got[query].values()))
    assert hits >= 0.9 * 5 * len(got)
