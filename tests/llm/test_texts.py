"""Scoring, tokens, notices and the mix, on small made-up texts with odd rows among them."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest

from cohortlab.llm import byte_bpe, language_id, license_scan, ngram_lm, source_mix, toxicity
from cohortlab.llm.text import mix

ODD = [(900, None), (901, ""), (902, " \n\t"), (903, "x" * 50_000), (904, "ab " * 60_000)]


def frame(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema)


def made_up(seed, stems, n=60):
    draw = random.Random(seed)
    return " ".join(draw.choice(stems) + draw.choice(["a", "o", "en", ""]) for _ in range(n))


def test_tokens_match_the_whole_text_and_decode_to_it(spark):
    texts = [*ODD, (1, "Don't split <|endoftext|> 12 345\r\n  naïve 日本語 🙂  end"), (1, "again"), (2, "word, " * 40_000)]
    got = byte_bpe.decode(byte_bpe.encode(frame(spark, texts))).collect()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        whole = byte_bpe._encoding(file.read(), byte_bpe.SPLIT_PATTERN)
    expected = sorted((i, whole.encode_to_numpy(t or "").astype("<u4").tobytes(), (t or "").encode()) for i, t in texts)
    assert sorted((r.doc_id, bytes(r.token_ids), bytes(r.decoded)) for r in got) == expected


def test_language_of_unseen_texts_and_of_texts_without_letters(spark):
    stems = {"aa": ["lum", "kor", "vit"], "bb": ["zsch", "pfen", "grü"]}
    rows = [(k, made_up(k, stems[lang]), lang) for k in range(40) for lang in ["aa" if k % 2 else "bb"]]
    model = language_id.train(frame(spark, [*rows, (50, "??", None), (51, None, "aa")], "doc_id long, text string, lang string"))
    asked = [(100, made_up(100, stems["aa"])), (101, made_up(101, stems["bb"])), (102, "123 !"), (103, None), (104, made_up(5, stems["aa"], 90_000))]
    got = {r.doc_id: (r.lang_pred, r.score) for r in language_id.predict(frame(spark, asked), model).collect()}
    assert {k: v[0] for k, v in got.items()} == {100: "aa", 101: "bb", 102: "und", 103: "und", 104: "aa"}
    assert all(0 <= score <= 1 for _, score in got.values())
    assert language_id.predict(frame(spark, []), model).count() == 0


def best_segments(scores, start, end):
    """The best segment between two places, and those on either side of it, recursively."""
    spans = [(sum(scores[a:b]), a, b) for a in range(start, end) for b in range(a + 1, end + 1)]
    score, a, b = max(spans, default=(0, 0, 0))
    return [*best_segments(scores, start, a), (a, b - 1, score), *best_segments(scores, b, end)] if score > 0 else []


def test_segments_are_all_maximal_ones():
    draw = random.Random(3)
    for _ in range(300):
        # Odd shares keep sums apart. Places without a score count as background.
        scores = [draw.choice([-0.5, -0.5, 1.0, 3.0]) + draw.random() / 10 for _ in range(18)]
        scores = [s if s > 0 else -0.45 for s in scores]
        found = toxicity.segments([(k, s) for k, s in enumerate(scores) if s > 0], -0.45)
        assert [(a, b, pytest.approx(s)) for a, b, s in best_segments(scores, 0, len(scores))] == found


def test_segments_take_time_in_proportion():
    far_apart = [(k * 50, 3.0) for k in range(400_000)]
    assert len(toxicity.segments(far_apart, -0.1)) == len(far_apart)


def test_toxic_texts_are_told_apart(spark):
    plain, bad = ["lum", "kor", "vit", "san", "mel"], ["grumbax", "florknid"]
    rows = [(k, made_up(k, plain) + (" " + made_up(k, bad, 4) if k % 4 == 0 else ""), int(k % 4 == 0)) for k in range(400)]
    model = toxicity.train(frame(spark, [*rows, (997, None, 1), (998, "x", None)], "doc_id long, text string, toxic int"))
    asked = [(k, made_up(k, plain) + (" Grumbaxo florkniden" if k % 2 else "")) for k in range(1000, 1040)]
    got = {r.doc_id: r.score for r in toxicity.score(frame(spark, [*asked, *ODD]), model).collect()}
    assert all((got[k] >= 0.5) == bool(k % 2) for k, _ in asked)
    assert all(got[k] < 0.5 for k, _ in ODD)
    nothing = toxicity.train(frame(spark, [], "doc_id long, text string, toxic int"))
    assert [r.score < 1e-6 for r in toxicity.score(frame(spark, [(1, "a")]), nothing).collect()] == [True]


@pytest.mark.parametrize("shard_bytes", [1 << 28, 1 << 10])
def test_token_scores_match_exact_counts(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(ngram_lm, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(ngram_lm, "REGION_ITEMS", 200)
    monkeypatch.setattr(ngram_lm, "FREQUENT", 5)
    learned = [(k, made_up(k, ["lum", "kor", "vit", "san"])) for k in range(50)]
    asked = [*learned[:5], (60, "unseen words only"), (61, None), (61, "lum"), (62, "new " * 500)]
    model = ngram_lm.train(frame(spark, [*learned, (99, None)]))
    counts = Counter(w for _, t in [*learned, (99, "")] for w in [*t.split(), "\n"])
    total, below = sum(counts.values()), sum(counts.values()) + 0.5 * (len(counts) + 1)
    got = sorted((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in ngram_lm.score(frame(spark, asked), model).collect())
    tokens = [(k, [*(t or "").split(), "\n"]) for k, t in asked]
    assert model.tokens == total
    assert got == sorted(
        (k, len(w), sum(counts[x] > 0 for x in w), round(sum(math.log10((counts[x] + 0.5) / below) for x in w), 6)) for k, w in tokens
    )


def test_pairs_seen_once_score_higher_than_unseen_ones(spark):
    model = ngram_lm.train(frame(spark, [(1, "lum kor vit san"), (2, "lum vit kor san")]))
    got = {r.doc_id: r.score for r in ngram_lm.score(frame(spark, [(1, "lum kor vit san"), (2, "san kor lum vit")]), model).collect()}
    assert got[1] > got[2] + 1


def test_unseen_words_have_a_probability(spark):
    learned = [(k, made_up(k, ["lum", "kor", "vit", "san"])) for k in range(50)]
    # Made-up words, so many that the filter seems to hold some of them.
    asked = [(100 + k, " ".join(f"{k}x{n}" for n in range(2000))) for k in range(5)]
    scored = ngram_lm.score(frame(spark, asked), ngram_lm.train(frame(spark, learned))).collect()
    assert len(scored) == 5
    assert all(math.isfinite(r.score) and r.score > 1.1 * r.base_score for r in scored)


def test_looking_up_frequent_grams_takes_no_more_steps(monkeypatch):
    gram = np.arange(1, 2001, dtype=np.uint64) << np.uint64(2)
    n = np.where(np.arange(2000) % 100 == 0, 10**9, np.arange(2000) % 7 + 1)
    shard = ngram_lm.Shard([0], [ngram_lm._fill(gram, n)], 1)
    level, exact = shard.look_up(gram), np.searchsorted(ngram_lm.LEVELS, n, side="right")
    assert (level >= exact).all() and (level == exact).mean() > 0.97
    hashed = []
    monkeypatch.setattr(ngram_lm, "mix", lambda x: hashed.append(len(x)) or mix(x))
    shard.look_up(gram)
    # Once each, and again for the few whose levels fill more than one word of the filter.
    assert sum(hashed) < 1.1 * len(gram)


@pytest.mark.parametrize("frequent", [0, 1000])
def test_probabilities_of_all_next_words_add_up_to_one(spark, monkeypatch, frequent):
    monkeypatch.setattr(ngram_lm, "FREQUENT", frequent)
    draw = random.Random(8)
    vocabulary = [f"w{k}" for k in range(300)]
    texts = [" ".join(vocabulary[min(int(draw.paretovariate(0.7)) - 1, 299)] for _ in range(60)) for _ in range(80)]
    model = ngram_lm.train(frame(spark, list(enumerate(texts))))
    seen = Counter(w for t in texts for w in t.split())
    # The end token follows once, an unseen word stands for all others.
    contexts = [w for w, _ in seen.most_common(3)] + [min(seen)]
    asked = {(h, w): f"{h} {w}".strip() for h in contexts for w in [*seen, "unseen", ""]}
    regions = sorted((r.region, bytes(r.bits)) for r in model.regions.collect())
    shard = ngram_lm.Shard([k for k, _ in regions], [b for _, b in regions], model.region_count)
    tokens, sizes, found = ngram_lm._levels_of([(None, None, t) for t in asked.values()], shard)
    names, *exact = ngram_lm._frequent(model)
    chance = ngram_lm.chances(sizes, found, *(ngram_lm._count_of(tokens, names, n) for n in exact), model.tokens, model.vocabulary)
    total = Counter()
    for (h, _), p in zip(asked, chance[sizes.cumsum() - sizes + 1], strict=True):
        total[h] += p
    assert all(p == pytest.approx(1, abs=0.05 if frequent else 0.2) for p in total.values()), total


def test_mix_meets_targets_and_repeats_no_text_more_than_twice(spark):
    draw = random.Random(1)
    rows = [(k, "w " * draw.randrange(0, 200), draw.choice(["a", "a", "a", "b", "c", None])) for k in range(300)]
    sizes = source_mix.document_sizes(frame(spark, [*rows, (500, None, "a")], "doc_id long, text string, source string"))
    got = source_mix.mix_sources(sizes).collect()
    assert len(got) == 301 and all(0 <= r.taken <= 2 * r.size for r in got)
    taken, target = Counter(), {}
    for r in got:
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert all(0 <= p <= 1 for p in r.positions)
    assert all(abs(taken[s] - t) <= 1 for s, t in target.items())
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.size for r in got))
    assert sorted(map(str, got)) == sorted(map(str, source_mix.mix_sources(sizes.repartition(3)).collect()))
    assert source_mix.mix_sources(sizes.limit(0)).count() == 0


def test_mix_follows_the_schedule_in_training_order(spark):
    sizes = spark.createDataFrame([(k, "abcd"[k % 4], 10) for k in range(8000)] + [(9000, "a", 0)], "doc_id long, source string, size long")
    # "a" and "c" are used up to the middle only, "b" and "d" mostly after it.
    schedule = [(0.0, (4.0, 0.0)), (0.5, (0.0, 1.0)), (1.0, (0.0, 3.0))]
    got = source_mix.mix_sources(sizes, schedule=schedule, total=0.5).collect()
    first = [r.positions[0] for r in got if r.positions]
    assert first == sorted(first) and [bool(r.positions) for r in got] == sorted((bool(r.positions) for r in got), reverse=True)
    # Weights add up to 1 for "a" and 1.25 for "b" over all of training.
    assert {r.source: r.target for r in got} == pytest.approx({s: 40_000 * w / 4.5 for s, w in zip("abcd", (1, 1.25, 1, 1.25), strict=True)})
    for source, reached in (("a", [0.75, 1, 1]), ("b", [0.05, 0.2, 0.5])):
        taken = [(r.positions[0], r.taken) for r in got if r.source == source and r.positions]
        for time, share in zip((0.25, 0.5, 0.75), reached, strict=True):
            assert sum(n for p, n in taken if p <= time) / sum(n for _, n in taken) == pytest.approx(share, abs=0.01)


def test_licence_notices_are_named_and_other_mentions_are_not(spark):
    texts = [
        (1, "some text\nReleased under the MIT License.\nmore"), (2, "Licensed under the Apache License, Version 2.0."),
        (3, "My driving licence was renewed yesterday at the town hall"), *ODD,
    ]
    got = {r.doc_id: (r.licences, r.lines) for r in license_scan.licence_notices(frame(spark, texts)).collect()}
    assert got[1] == (["MIT"], [1]) and got[2] == (["Apache-2.0"], [0])
    assert all(got[k] == ([], []) for k in (3, 900, 901, 902, 903, 904))


def test_long_white_space_is_encoded_like_short(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = file.read()
    split, whole = byte_bpe._encoding(ranks, byte_bpe.SPLIT_PATTERN), byte_bpe._encoding(ranks, byte_bpe._WHOLE)
    for space in (" " * 1500, "\n" * 1500, " \n\t" * 500, "\u3000" * 1200):
        for text in (space, space + "a", "a" + space, "a" + space + "b", "a." + space + "12" + space, "a" + space + "\x1cb"):
            assert np.frombuffer(byte_bpe.encoded(text, split, whole), "<u4").tolist() == split.encode_ordinary(text), repr(text[:3] + text[-3:])
    rows = [(1, "a" + " " * 2_000_000 + "b"), (2, "\n" * 2_000_000)]
    decoded = byte_bpe.decode(byte_bpe.encode(spark.createDataFrame(rows, "doc_id long, text string"))).collect()
    assert {r.doc_id: r.decoded.decode() for r in decoded} == dict(rows)


@pytest.mark.parametrize("text", [
    "license", "the license of the software", "Licensed under the GNU Lesser General Public License, version 3.",
    "This program is free software under the GNU Affero General Public License, version 3.",
    "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    "Licensed under the Mozilla Public License, version 1.1.", "Licensed under the Apache License, Version 1.1.", "Released under the BSD 2-Clause License.",
])
def test_other_licences_and_plain_prose_are_not_named(text):
    assert license_scan.Scanner(license_scan.TEMPLATES).match(text) is None


def test_notices_are_found_inside_other_prose(spark):
    texts = [
        (1, "We like sharing. Released under the MIT License. Have fun with it, and tell us what you made of it on our pages."),
        (2, "the tool was written last year and is now licensed under CC BY-SA 4.0 because we like sharing\nLicensed under CC BY-NC 4.0. Released under the ISC License."),
    ]
    got = {r.doc_id: (r.licences, r.lines) for r in license_scan.licence_notices(frame(spark, texts)).collect()}
    assert got == {1: (["MIT"], [0]), 2: (["CC-BY-SA-4.0", "CC-BY-NC-4.0", "ISC"], [0, 1, 1])}


def test_no_language_is_left_out(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MATRIX_VALUES", 1 << 18)
    stems = {f"l{n:03}": [chr(0x4E00 + 3 * n + k) * 2 for k in range(3)] for n in range(60)}
    rows = [(k, made_up(k, stems[name]), name) for k, name in enumerate([*stems, *stems])]
    model = language_id.train(frame(spark, rows, "doc_id long, text string, lang string"))
    assert model.languages == sorted(stems) and model.log_probability.size <= 1 << 18
    asked = [(k, made_up(1000 + k, stems[name])) for k, name in enumerate(stems)]
    got = {r.doc_id: r.lang_pred for r in language_id.predict(frame(spark, asked), model).collect()}
    assert sum(got[k] == name for k, name in enumerate(stems)) >= 57
