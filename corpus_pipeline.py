"""Corpus preparation: raw documents to tokens ready for training.

``run`` applies the stages in order to the ``documents`` table. Each stage is
written as Parquet and read back, so a lost executor repeats one stage at
most. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.llm import stages
from cohortlab.llm.text import staged
from cohortlab.sources.tables import load_table

STAGES = [
    ("toxicity", stages.without_toxic),
    ("near_duplicates", stages.without_near_copies),
    ("repeated_passages", stages.without_repeated_passages),
    ("source_mix", stages.mixed_by_source),
    ("tokens", stages.tokenized),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of all documents that the stages keep, in training order."""
    docs = load_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name)
    return docs
