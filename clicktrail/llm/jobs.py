"""The corpus operators applied to the tables of a folder: `job(spark, base_dir)`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm.clusters import cluster_vectors
from clicktrail.llm.common import table
from clicktrail.llm.decontaminate import contaminated_words
from clicktrail.llm.exact_dedup import exact_duplicates
from clicktrail.llm.hard_negatives import mine_hard_negatives
from clicktrail.llm.html_text import extract_main_text
from clicktrail.llm.licences import licence_notices
from clicktrail.llm.packing import pack_documents
from clicktrail.llm.quality import fit_quality_rules, scored
from clicktrail.llm.repeated_passages import remove_repeated_passages
from clicktrail.llm.simhash import near_duplicates
from clicktrail.llm.vector_copies import vector_copies


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, and the items they come from."""
    found = contaminated_words(
        table(spark, base_dir, "documents").select("doc_id", "text"), table(spark, base_dir, "benchmark")
    )
    return found.select(
        "document.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its quality score by a model that has not seen a third of the labels."""
    documents = table(spark, base_dir, "documents").select("doc_id", "text")
    labels = table(spark, base_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit_quality_rules(documents, labels.filter(~held_out))
    return scored(documents, model).select(F.col("document.doc_id").alias("doc_id"), "score").select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"),
    )


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: the equal document that stays, and how many are equal."""
    return exact_duplicates(table(spark, base_dir, "documents"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as token ids, packed into sequences of 2,048."""
    return pack_documents(table(spark, base_dir, "documents"))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its fingerprint over 4-word shingles and its group within 4 bits."""
    return near_duplicates(table(spark, base_dir, "documents"))


def passage_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its words, those removed as repeats of earlier documents, and a digest of the rest."""
    kept = remove_repeated_passages(table(spark, base_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def page_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per web page: its main text and how long it is."""
    return extract_main_text(table(spark, base_dir, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("bigint")
    )


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: the licences it names."""
    return licence_notices(table(spark, base_dir, "documents"))


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per embedding: its cluster of eight after ten rounds, and how far it is from the centroid."""
    return cluster_vectors(table(spark, base_dir, "embeddings"), clusters=8, rounds=10)


def embedding_hard_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every hundredth embedding: its positives, and ten hard negatives for each.

    Every seventh row takes the next label first, which gives anchors some positives that
    are no nearer than their negatives.
    """
    embeddings = table(spark, base_dir, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(embeddings.withColumn("label", moved), F.col("vec_id") % 100 == 0)


def embedding_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per embedding: its near copies of the same label, and the row that stands for them."""
    return vector_copies(table(spark, base_dir, "embeddings"))
