"""The training corpus built from raw documents, stage by stage.

Low-quality documents go first, then exact copies, near copies and documents that
hold benchmark passages; the rest is packed into training sequences. Each stage
reads what the one before it wrote to the shared folder, where only the last result stays.

A NULL text counts as empty everywhere, rows are told apart by doc_id and text, and extra
columns go along unchanged until packing. Any table may be empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktrail.llm.common import keep_only, stored, table
from clicktrail.llm.decontaminate import without_contaminated
from clicktrail.llm.exact_dedup import without_exact_duplicates
from clicktrail.llm.packing import pack_documents
from clicktrail.llm.quality import fit_quality_rules, scored
from clicktrail.llm.simhash import without_near_duplicates


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules, fitted on the labelled ones, do not reject.

    Equal scores are treated alike, and repeated rows are judged each. Without labels all stay.
    """
    model = fit_quality_rules(docs, table(spark, sf_dir, "labels"))
    return scored(docs, model).filter("score >= 0.5").select("document.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each set of equal texts: the one with the largest doc_id, NULL being the smallest."""
    return without_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest doc_id; rows without one stay."""
    return without_near_duplicates(docs, shingle_words=4, max_bits=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark; documents without words stay."""
    return without_contaminated(docs, table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents, packed into sequences of 2,048 tokens; an empty document is its end mark."""
    return pack_documents(docs, sequence_length=2048)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the packed pieces."""
    docs, keep = table(spark, sf_dir, "documents"), keep_only(spark)
    for name, stage in STAGES:
        docs = keep(stored(stage(spark, docs, sf_dir), f"corpus-{name}"))
    return docs
