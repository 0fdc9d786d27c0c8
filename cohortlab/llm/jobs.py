"""Ready-made jobs over the ``documents``, ``labels`` and ``embeddings`` tables, with production settings.

Each takes ``(spark, tables_dir)`` and returns one row per document, vector or
result, with digests where the operator's own output is large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm import (
    byte_bpe,
    language_id,
    license_scan,
    ngram_lm,
    packing,
    paragraph_dedup,
    repeated_runs,
    sketch_dedup,
    source_mix,
    toxicity,
    vector_dedup,
    vector_search,
)
from cohortlab.llm.text import fold, staged
from cohortlab.sources.tables import load_table


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(``doc_id``, ``text``, ``toxic``) of the labelled documents."""
    marks = labels.where(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return docs.select("doc_id", "text").join(marks, "doc_id")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labelled ones outside every fifth fold."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 5) == 0
    labels = load_table(spark, tables_dir, "labels").where(~held_out)
    model = toxicity.train(labelled_documents(docs.where(~held_out), labels))
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the bytes they decode to."""
    docs = load_table(spark, tables_dir, "documents")
    decoded = byte_bpe.decode(byte_bpe.encode(docs))
    return decoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of one and a half times all words takes from each document, and when."""
    docs = load_table(spark, tables_dir, "documents")
    return source_mix.mix_sources(staged(source_mix.document_sizes(docs), "document_sizes")).drop("source")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from those outside one fold in four."""
    docs = load_table(spark, tables_dir, "documents")
    held_out = fold("doc_id", 4) == 2
    model = language_id.train(docs.where(~held_out))
    return language_id.predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of documents that share four fifths of their word pairs."""
    return sketch_dedup.near_duplicates(load_table(spark, tables_dir, "documents"), width=2, percent=80)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of vectors whose cosine is 0.9 or more."""
    return vector_dedup.near_duplicate_vectors(load_table(spark, tables_dir, "embeddings"), threshold=0.9)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth vector."""
    return vector_search.nearest_neighbours(load_table(spark, tables_dir, "embeddings"), every=20, k=20)


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that each document names, and where."""
    return license_scan.licence_notices(load_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has too."""
    return paragraph_dedup.repeated_passages(load_table(spark, tables_dir, "documents"), least=50)


def document_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document, by a model of those outside one fold in five."""
    docs = load_table(spark, tables_dir, "documents")
    held_out = fold("doc_id", 5) == 1
    model = ngram_lm.train(docs.where(~held_out))
    scored = ngram_lm.score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs of at least six words and four periods in each text: their number, the one repeated most often, and digests."""
    found = repeated_runs.repeated_runs(docs, least=6, times=4)
    each = F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("times"), (-r["start"]).alias("a"), (-r["period"]).alias("b"), r.alias("run")))
    most = F.array_max(each)["run"]
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(most[c].alias(c) for c in ("start", "length", "period")),
        F.floor(1000 * most["length"] / most["period"]).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the tokens of every document lie in training sequences of 2048."""
    pieces = packing.packed_sequences(load_table(spark, tables_dir, "documents"), capacity=2048, end=1)
    return pieces.withColumn("ids_crc32", F.crc32("token_ids")).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
