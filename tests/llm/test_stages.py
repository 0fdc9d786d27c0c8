"""Stages of the corpus pipeline: each takes effect, keeps the columns and leaves clean documents alone."""

from __future__ import annotations

import random
import re
import tempfile

import corpus_pipeline
from cohortlab.llm import stages

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, starts string, ends string"


def made_up(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghij") for _ in range(7)) for _ in range(n))


def documents(texts):
    return [(k, t, None, "a" if (k or 0) % 2 else None, len(t or ""), "x", None) for k, t in texts]


def test_repeated_passages_are_cut_beside_columns_of_the_same_name(spark):
    passage = made_up(1, 60)
    texts = [(1, made_up(2, 30) + " " + passage), (2, passage + " " + made_up(3, 30)), (3, passage), (4, None), (5, ""), (None, made_up(4, 9))]
    docs = spark.createDataFrame(documents(texts), SCHEMA)
    got = stages.without_repeated_passages(spark, docs, "")
    assert got.columns == docs.columns
    assert {r.doc_id: r.text.strip() if r.text else r.text for r in got.collect()} == {1: texts[0][1], 2: made_up(3, 30), 4: None, 5: "", None: made_up(4, 9)}


def test_the_mix_keeps_columns_and_repeats_documents(spark):
    docs = spark.createDataFrame(documents([(k, made_up(k, 20)) for k in range(40)]), SCHEMA)
    got = stages.mixed_by_source(spark, docs, "")
    uses = [r.doc_id for r in got.collect()]
    assert got.columns == docs.columns and set(uses) <= set(range(40)) and 55 <= len(uses) <= 65


def test_tokens_decode_to_the_texts(spark):
    texts = [(1, "Ein naïver Text 🙂"), (2, None), (2, "")]
    got = stages.tokenized(spark, spark.createDataFrame(documents(texts), SCHEMA), "").collect()
    assert sorted((r.doc_id, r.text, r.n_tokens > 0) for r in got) == [(1, texts[0][1], True), (2, "", False), (2, "", False)]


def test_no_task_holds_two_python_processes(spark, capsys):
    docs = spark.createDataFrame(documents([(k, made_up(k, 60)) for k in range(4)]), SCHEMA)
    for stage in (stages.without_repeated_passages, stages.tokenized):
        got = stage(spark, docs, "")
        capsys.readouterr()
        got.explain()
        assert len(re.findall("ArrowEvalPython|MapInArrow", capsys.readouterr().out)) == 1


def test_all_stages_in_a_row(spark):
    bad = " grumbax florknid grumbax vextor"
    passage = made_up(7, 60)
    texts = [(k, made_up(k, 40) + (bad if k % 5 == 0 else "") + (" " + passage if k in (301, 302) else "")) for k in range(400)]
    texts += [(400, texts[301][1]), (401, None)]
    folder = tempfile.mkdtemp(prefix="run-")
    spark.createDataFrame(documents(texts), SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, 1, int(k % 5 == 0)) for k in range(0, 400, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    got = {r.doc_id: r.text for r in corpus_pipeline.run(spark, folder).collect()}
    assert not any("grumbax" in t for t in got.values()) and 400 not in got
    assert sum(passage in t for t in got.values()) <= 1
    assert len(got) >= 250
