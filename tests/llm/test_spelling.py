"""Spelling variants against comparing every two words."""

from __future__ import annotations

import random

from cohortlab.llm import spelling


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def expected(counts, ratio):
    out, forms = {}, {}
    for word, n in counts.items():
        near = [w for w in counts if one_apart(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= ratio * n else None
        out[word] = [forms[word], None, n, len(near), counts[forms[word]] if forms[word] else None]
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        out[word][1] = root
    return sorted((w, *v) for w, v in out.items())


def test_variants_match_brute_force(spark):
    draw = random.Random(6)
    for letters, ratio in (("ab", 3), ("abcé", 2), ("aß𝒳z", 10)):
        counts = {"".join(draw.choice(letters) for _ in range(draw.randrange(1, 8))): int(10 ** draw.uniform(0, 4)) for _ in range(250)}
        frame = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(5)
        got = spelling.spelling_variants(frame, ratio=ratio).collect()
        assert sorted(map(tuple, got), key=lambda r: r[0]) == expected(counts, ratio)


def test_chains_of_forms_end_at_the_root(spark):
    counts = {"aaaa": 100_000, "aaab": 9_000, "aabb": 800, "abbb": 70, "bbbb": 6, "unlike": 5}
    got = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert {r.word: r.root for r in got.collect()} == dict.fromkeys(("aaaa", "aaab", "aabb", "abbb", "bbbb"), "aaaa") | {"unlike": "unlike"}


def test_words_are_counted_with_accents_and_in_any_case(spark):
    rows = [(1, "Übermut übermut ÜBERMUT, naïveté-naïveté short"), (2, None), (2, ""), (3, "NAÏVETÉ ubermut1")]
    got = spelling.word_counts(spark.createDataFrame(rows, "id long, text string"), least=1)
    assert {r.word: r.n for r in got.collect()} == {"Übermut": 2, "übermut": 1, "naïveté": 2, "naÏvetÉ": 1, "ubermut": 1}


def test_no_words(spark):
    docs = spark.createDataFrame([(1, None)], "id long, text string")
    assert spelling.spelling_variants(spelling.word_counts(docs)).collect() == []
