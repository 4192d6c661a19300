"""Corpus queries over a folder of tables: ``documents``, ``benchmark``, ``labels``, ``pages``.

Each applies one operator to a whole table and returns its decisions as columns that
are easy to compare: ids, counts, hashes. The operators themselves return full rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerbook.llm import licences, quality, setsketch, toxicity
from partnerbook.llm.columns import remainder, word_count
from partnerbook.llm.decontamination import mark_contamination
from partnerbook.llm.learning import score_columns
from partnerbook.llm.mixing import Mix, mix_sources, source_key, source_targets
from partnerbook.llm.sharding import shard_rows
from partnerbook.llm.simhash import near_duplicates
from partnerbook.llm.surrogates import replace_personal_data

SHARDS = 16


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document in one of 16 shards whose row counts differ by one at most."""
    placed = shard_rows(table(spark, folder, "documents"), SHARDS)
    return placed.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all sources by weight, and count the words of every document that the mix holds."""
    docs, mix = table(spark, folder, "documents").select("doc_id", "source", "text"), Mix()
    copies = mix_sources(docs, mix).groupBy("doc_id").agg(F.sum(word_count(F.col("text"))).alias("words"))
    sized = docs.select("doc_id", source_key(F.col("source")).alias("origin"), word_count(F.col("text")).alias("size"))
    targets = source_targets(sized.groupBy("origin").agg(F.sum("size").alias("source_size")), mix)
    both = sized.join(targets, sized["origin"] == targets["of_source"]).join(copies, "doc_id", "left")
    return both.select("doc_id", "size", "source_size", "target", F.coalesce("words", F.lit(0)).alias("taken"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality; a third of the labelled ids is held out of training."""
    return _scored(spark, folder, 3, 1, quality.train, quality.score_quality)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity; a fifth of the labelled ids is held out of training."""
    return _scored(spark, folder, 5, 0, toxicity.train, toxicity.score_toxicity)


def _scored(spark, folder, folds, held_fold, train, score) -> DataFrame:
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = remainder(F.col("doc_id"), folds) == held_fold
    model = train(docs, table(spark, folder, "labels").where(~held_out))
    return score(docs, model).select("doc_id", held_out.alias("held_out"), *score_columns(F.col("score")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked, at most two bits apart."""
    groups = near_duplicates(table(spark, folder, "documents"))
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share 85 percent of their word shingles, and keep one of each group."""
    groups = setsketch.near_duplicates(table(spark, folder, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = mark_contamination(docs, table(spark, folder, "benchmark")).select("doc_id", "found.*")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licence families that notices in every document name."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return licences.document_licences(docs, licences.train(docs))


def documents_without_personal_data(
    spark: SparkSession, folder: str, key: str = "change this key"
) -> DataFrame:
    """Every document with its personal data replaced by surrogates."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return replace_personal_data(docs, key)
