"""Toxic passages: maximum-scoring segments over token log-odds.

Tokens are lower-cased runs of letters. From labelled texts, each token that
is frequent in toxic texts gets the log-odds of its rate in toxic against
clean texts, with a Dirichlet prior in proportion to its overall rate. A token
counts once a text, and near copies of a text count once. Rare
inflections of one stem are learned through word beginnings, which score a
word that is not known itself. All other tokens share one small negative
score.

A linear-time scan finds every maximal segment of positive score. Segment
scores of clean texts follow an extreme-value distribution: in a text of ``n``
tokens, about ``K * n * exp(-lambda * s)`` segments reach ``s`` by chance. What
each segment has beyond that expectation adds up to the text's evidence, which
a logistic curve, fitted on the labelled texts, turns into a score from 0 to 1.

Texts without letters, empty and null texts have no segments and get the
score of no evidence. Without toxic or without clean labelled texts, every
score is 0.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.text import bounded_sample, map_rows, mix, shingles, values, word_hashes, words
from cohortlab.session import materialize

_TOKEN = re.compile(r"[^\W\d_]+")
# Lengths of the word beginnings that can stand for a stem.
STEMS = range(4, 9)
# Tokens and stems are learned from this many toxic texts on.
LEAST = 5
# How many tokens may pass as toxic by chance.
FALSE_TOKENS = 0.05
# Weight of the Dirichlet prior, as a share of all tokens.
PRIOR = 0.002


@dataclass
class ToxicityModel:
    """``scores``: log-odds of words, and of word beginnings (with ``*``); the rest: constants of the calibration."""

    scores: dict[str, float] = field(default_factory=dict)
    background: float = -0.01
    decay: float = 1.0
    rate: float = 1.0
    slope: float = 0.0
    offset: float = -50.0


def features(token: str) -> list[str]:
    """A token and its beginnings, longest first."""
    return [token, *(token[:n] + "*" for n in reversed(STEMS) if n <= len(token))]


def token_score(token: str, scores: dict[str, float]) -> float | None:
    """Log-odds of the token, else of its longest known beginning."""
    score = scores.get(token)
    for n in reversed(STEMS):
        if score is not None:
            break
        if n <= len(token):
            score = scores.get(token[:n] + "*")
    return score


def segments(found: list[tuple[int, float]], background: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (first token, last token, score), in order.

    ``found`` has the (position, score) of the tokens that score above the
    background. Each segment on the stack keeps the running total before and
    after it; a new token merges back over segments that started lower and
    ended lower. Each also knows the last one before it that started lower, so
    segments that can no longer be extended are passed over only once, and the
    scan takes time in proportion to the number of tokens.
    """
    stack: list[tuple[int, int, float, float]] = []
    lower: list[int] = []
    gained = 0.0
    for count, (place, score) in enumerate(found):
        before = gained + background * (place - count)
        gained += score
        start, after = place, before + score
        k = len(stack) - 1
        while True:
            while k >= 0 and stack[k][2] >= before:
                k = lower[k]
            if k < 0 or stack[k][3] >= after:
                break
            start, before = stack[k][0], stack[k][2]
            earlier = lower[k]
            del stack[k:], lower[k:]
            k = earlier
        stack.append((start, place, before, after))
        lower.append(k)
    return [(a, b, high - low) for a, b, low, high in stack]


def scan(text: str | None, model: ToxicityModel, known: dict[str, float | None]) -> tuple[int, list[tuple[int, int, float]], list[tuple[int, int]]]:
    """Number of tokens, segments, and each segment's character span. ``known`` remembers the scores of tokens."""
    found, spans, count = [], {}, 0
    for match in _TOKEN.finditer(text.lower() if text else ""):
        token = match[0]
        if token not in known:
            if len(known) > 500_000:
                known.clear()
            known[token] = token_score(token, model.scores)
        if (score := known[token]) is not None:
            found.append((count, score))
            spans[count] = match.span()
        count += 1
    parts = segments(found, model.background)
    return count, parts, [(spans[a][0], spans[b][1]) for a, b, _ in parts]


def evidence(tokens: int, parts: list[tuple[int, int, float]], model: ToxicityModel) -> tuple[float, list[float]]:
    """Evidence of a text, and of each segment: its score beyond what chance gives in a text of this length."""
    chance = math.log(max(model.rate * tokens, 1.0))
    each = [max(0.0, model.decay * score - chance) for *_, score in parts]
    return sum(each), each


def probability(total: float, model: ToxicityModel) -> float:
    return 1 / (1 + math.exp(-min(max(model.slope * total + model.offset, -50.0), 50.0)))


def train(labelled: DataFrame, *, key: str = "doc_id", text: str = "text", toxic: str = "toxic", sample: int = 20_000, lexicon: int = 50_000) -> ToxicityModel:
    """Learn from about ``sample`` of the rows whose label is 0 or 1 (all, if there are no more).

    ``lexicon`` bounds the number of scored words and word beginnings.
    """
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(toxic).cast("int").alias("toxic"))
    rows = materialize(_distinct(bounded_sample(rows.where(F.col("toxic").isin(0, 1)), "key", sample)))

    frequent = _counts(rows.where("toxic = 1"), None).where(F.col("n") >= LEAST).orderBy(F.desc("n"), "feature").limit(4 * lexicon)
    toxic_counts = {r.feature: r.n for r in frequent.collect()}
    size = {r.toxic: r.n for r in _counts(rows, {""}).groupBy("toxic").agg(F.sum("n").alias("n")).collect()}
    if not toxic_counts or not size.get(0) or not size.get(1):
        return ToxicityModel()
    clean_counts = {r.feature: r.n for r in _counts(rows.where("toxic = 0"), set(toxic_counts)).collect() if r.feature}

    total, share = size[0] + size[1], size[1] / (size[0] + size[1])
    chance = math.log(len(toxic_counts) / FALSE_TOKENS)
    weighed = []
    for name, n1 in toxic_counts.items():
        n0 = clean_counts.get(name, 0)
        # How unlikely these counts are if the token were as frequent in clean texts.
        surprise = n1 * math.log(n1 / ((n0 + n1) * share)) + (n0 * math.log(n0 / ((n0 + n1) * (1 - share))) if n0 else 0)
        prior = PRIOR * (n0 + n1)
        odds = math.log((n1 + prior) / (size[1] + PRIOR * total - n1 - prior)) - math.log((n0 + prior) / (size[0] + PRIOR * total - n0 - prior))
        if odds > 1 and surprise > chance:
            weighed.append((surprise, odds, n1, n0, name))
    chosen = sorted(weighed, reverse=True)[:lexicon]
    model = ToxicityModel({name: odds for _, odds, _, _, name in chosen})
    covered1, covered0 = (sum(x[i] for x in chosen if not x[4].endswith("*")) for i in (2, 3))
    model.background = min(math.log((1 - min(covered1 / size[1], 0.5)) / (1 - min(covered0 / size[0], 0.5))), -1e-3)
    return _calibrate(rows, model, {x[4]: x[3] / size[0] for x in chosen})


def _distinct(rows: DataFrame) -> DataFrame:
    """(``text``, ``toxic``) without near copies: texts that share the smallest hash of their word runs under one of three hash functions."""

    def smallest(text: str | None, toxic: int) -> tuple:
        runs = shingles(word_hashes(words(text)), 3)
        keys = [int(mix(runs + np.uint64(k)).min() >> np.uint64(1)) for k in (1, 2, 3)] if len(runs) else [0, 0, 0]
        return text, toxic, *keys

    keyed = map_rows(rows.select("text", "toxic"), smallest, "text string, toxic int, k1 bigint, k2 bigint, k3 bigint")
    for key in ("k1", "k2", "k3"):
        keyed = keyed.groupBy(key, "toxic").agg(F.min_by(F.struct("text", "k1", "k2", "k3"), F.struct("k1", "k2", "k3", "text")).alias("row")).select("row.*", "toxic")
    return keyed.select("text", "toxic")


def _counts(rows: DataFrame, only: set[str] | None) -> DataFrame:
    """(``toxic``, ``feature``, ``n``) over (``text``, ``toxic``): in how many texts each feature is, of all or of those in ``only``; feature '' counts all tokens."""
    shared = rows.sparkSession.sparkContext.broadcast(only)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        tokens: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1), strict=True):
                tokens[toxic.as_py()].update(set(_TOKEN.findall((text.as_py() or "").lower())))
        for label, seen in tokens.items():
            totals: Counter = Counter()
            for token, n in seen.items():
                for name in ("", *features(token)):
                    if name if wanted is None else name in wanted:
                        totals[name] += n
            if totals:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([label] * len(totals), pa.int32()), pa.array(totals, pa.string()), pa.array(totals.values(), pa.int64())], ["toxic", "feature", "n"]
                )

    return rows.mapInArrow(count, "toxic int, feature string, n long").groupBy("toxic", "feature").agg(F.sum("n").alias("n"))


def _calibrate(rows: DataFrame, model: ToxicityModel, clean_rate: dict[str, float]) -> ToxicityModel:
    """Fit the extreme-value constants on clean texts and the logistic curve on all."""
    # lambda: where the scores' moment generating function over clean tokens returns to 1.
    scores = np.array([model.scores[name] for name in clean_rate])
    rates = np.array([max(r, 1e-9) for r in clean_rate.values()])
    low, high = 1e-3, 1.0
    mean = lambda x: float(rates @ np.exp(x * scores)) + (1 - min(rates.sum(), 0.5)) * math.exp(x * model.background)
    while mean(high) < 1 and high < 8:
        high *= 2
    for _ in range(40):
        middle = (low + high) / 2
        low, high = (middle, high) if mean(middle) < 1 else (low, middle)
    model.decay = min(max(high, 0.2), 1.0)

    shared = rows.sparkSession.sparkContext.broadcast(model)

    def measure(known: dict, text: str | None, toxic: int) -> tuple:
        tokens, parts, _ = scan(text, shared.value, known)
        top = max((score for *_, score in parts), default=0.0)
        return toxic, tokens, top, [score for *_, score in parts]

    measured = map_rows(rows, measure, "toxic int, tokens bigint, top double, parts array<double>", lambda: ({},)).collect()
    clean = [r.tokens * math.exp(-model.decay * r.top) for r in measured if not r.toxic]
    model.rate = 1 / max(float(np.mean(clean)), 1.0)
    x = np.array([evidence(r.tokens, [(0, 0, s) for s in r.parts], model)[0] for r in measured])
    y = np.array([r.toxic for r in measured], float)
    model.slope, model.offset = _logistic(np.minimum(x, 20.0), y)
    return model


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton's method with a weak pull of the slope towards 1."""
    data = np.stack([x, np.ones_like(x)], axis=1)
    beta = np.array([1.0, math.log((y.mean() + 1e-6) / (1 - y.mean() + 1e-6))])
    start = beta.copy()
    pull = np.diag([1.0, 0.01])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(data @ beta, -50, 50)))
        step = np.linalg.solve((data * (p * (1 - p))[:, None]).T @ data + pull, data.T @ (y - p) - pull @ (beta - start))
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-9:
            break
    return float(beta[0]), float(beta[1])


def score(docs: DataFrame, model: ToxicityModel, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, ``score``, ``passages``): how likely each text is toxic, and its passages beyond chance.

    A passage is given by its first and its last-plus-one character in the
    lower-cased text, as two numbers in a row in ``passages``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(known: dict, row_key, value: str | None) -> tuple:
        tokens, parts, spans = scan(value, shared.value, known)
        total, each = evidence(tokens, parts, shared.value)
        return row_key, probability(total, shared.value), [place for span, e in zip(spans, each, strict=True) if e > 0 for place in span]

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return map_rows(rows, judge, f"key {kind}, score double, passages array<int>", lambda: ({},)).withColumnRenamed("key", key)


def text_score(spark: SparkSession, model: ToxicityModel) -> Callable[[str], Column]:
    """Function of a text column to its score, for use in filters."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, float | None] = {}
        for texts in parts:
            found = (scan(text, shared.value, known) for text in values(texts))
            yield pa.array([probability(evidence(tokens, segments, shared.value)[0], shared.value) for tokens, segments, _ in found], pa.float64())

    return scored
