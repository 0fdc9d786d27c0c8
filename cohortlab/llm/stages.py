"""Stages of the corpus pipeline: ``(spark, docs, tables_dir)`` to the documents that go on.

All but ``tokenized`` return the columns of ``docs``, extra ones included.
Rows without an id pass the two deduplication stages as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm import byte_bpe, paragraph_dedup, sketch_dedup, source_mix, toxicity
from cohortlab.llm.jobs import labelled_documents
from cohortlab.llm.text import staged, values
from cohortlab.sources.tables import load_table


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents more likely toxic than not, by a model learned from the labelled ones."""
    model = toxicity.train(labelled_documents(docs, load_table(spark, tables_dir, "labels")))
    return docs.where(toxicity.text_score(spark, model)("text") < 0.5)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, once if its id and text repeat."""
    found = sketch_dedup.near_duplicates(docs, width=5, percent=80)
    marks = found.groupBy("doc_id").agg(F.bool_or("kept").alias("kept"), F.count("*").alias("n")).where("not kept or n > 1")
    marks = staged(marks, "near_copies")
    repeated = docs.join(marks.where("kept").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(marks.select("doc_id"), "doc_id", "left_anti").unionByName(repeated)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has; drop documents of which nothing is left."""
    found = paragraph_dedup.repeated_passages(docs, least=50)
    found = staged(found, "repeated_passages").select(F.col("text_id").alias("__key"), F.col("starts").alias("__starts"), F.col("ends").alias("__ends"))

    @F.arrow_udf("string")
    def cut(parts: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for columns in parts:
            yield pa.array((paragraph_dedup.without_passages(*row) for row in zip(*map(values, columns), strict=True)), pa.string())

    # Else the filter below and the result would each have every text cut.
    cut = cut.asNondeterministic()
    joined = docs.join(found, paragraph_dedup.text_id("doc_id", "text") == F.col("__key"), "left")
    columns = [docs[c] for c in docs.columns]
    shortened = joined.select(*columns, F.col("__key").isNotNull().alias("__cut"), cut(docs["text"], "__starts", "__ends").alias("__text"))
    shortened = shortened.where("not __cut or trim(__text) != ''")
    shortened = shortened.withColumn("text", F.col("__text"))
    if "n_chars" in docs.columns:
        shortened = shortened.withColumn("n_chars", F.when(F.col("__cut"), F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return shortened.select(*docs.columns)


def mixed_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in training order, as often as the mix of sources uses them."""
    mixed = source_mix.mix_sources(staged(source_mix.document_sizes(docs), "document_sizes"))
    return source_mix.training_order(docs, staged(mixed.select("doc_id", "positions"), "mix"))


def tokenized(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """(``doc_id``, ``n_tokens``, ``token_ids``, ``text``): the ids of each text, and the text they decode to."""
    decoded = byte_bpe.decode(staged(byte_bpe.encode(docs), "token_ids"))
    n_tokens = (F.octet_length("token_ids") / 4).cast("long")
    return decoded.select("doc_id", n_tokens.alias("n_tokens"), "token_ids", F.decode("decoded", "UTF-8").alias("text"))
