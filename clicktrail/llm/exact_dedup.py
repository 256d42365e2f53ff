"""Exact duplicates found by content-defined chunk recipes.

A text is cut where its content says so: at the first sentence end after
`MIN_CHUNK` characters, or at `MAX_CHUNK`. Chunks are deduplicated by the SHA-256 digest
of their bytes, and each distinct chunk gets a short identifier, verified to stand for
no other. The ordered list of identifiers is the document's recipe, 8 bytes for one to
several thousand characters, and documents are equal when their recipes are. Only
digests and recipes are shuffled; texts never leave the task that reads them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.common import join_groups, lower_ascii, stored

MIN_CHUNK = 1024
MAX_CHUNK = 8192


def chunks(text: Column) -> Column:
    """The text cut into content-defined chunks; joined again they give the text."""
    cut = f"(?s).{{{MIN_CHUNK},{MAX_CHUNK}}}?(?<=[.!?\\n])|.{{1,{MAX_CHUNK}}}"
    return F.regexp_extract_all(text, F.lit(cut), F.lit(0))


def chunk_digests(text: Column) -> Column:
    """The digests of a text's chunks, in order; an empty text has none."""
    return F.transform(chunks(text), lambda chunk: F.unhex(F.sha2(chunk, 256)))


def distinct_chunks(digests: DataFrame, identifier: Callable[[Column], Column]) -> DataFrame:
    """Each distinct chunk once: identifier, digest, and whether no other chunk has its identifier."""
    chunk = digests.select(F.explode("digests").alias("digest")).select(identifier(F.col("digest")).alias("identifier"), "digest")
    return chunk.groupBy("identifier").agg(
        F.min("digest").alias("digest"), (F.min("digest") == F.max("digest")).alias("verified")
    )


def recipes(digests: DataFrame, identifier: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """The rows with `recipe`, their chunks' verified identifiers, in place of `digests`.

    Should any two chunks share an identifier, which takes billions of chunks, digests
    stand for themselves.
    """
    verified = distinct_chunks(digests, identifier).filter(~F.col("verified")).isEmpty()
    short = F.transform("digests", lambda digest: identifier(digest)) if verified else F.col("digests")
    return digests.withColumn("recipe", short).drop("digests")


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document: the document that stays in its place, and the size of its group.

    Texts are equal when identical after lower-casing A-Z; of equal texts the largest
    doc_id stays. A NULL text counts as empty, and empty texts equal each other. A
    NULL doc_id is smaller than any other. Rows that repeat a doc_id and text are
    counted each, and stay or go together. Other columns are ignored.

    Columns: doc_id, keep_id, group_size, kept, text_sha256.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    prepared = documents.select("doc_id", lower_ascii(text).alias("text"))
    digests = stored(
        prepared.select(
            "doc_id", F.sha2("text", 256).alias("text_sha256"), chunk_digests(F.col("text")).alias("digests")
        ),
        "chunk-digests",
    )
    listed = recipes(digests)
    groups = stored(
        listed.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")),
        "recipe-groups",
    )
    return join_groups(listed, groups, "recipe", "group_size").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def without_exact_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each set of equal texts, with all its columns unchanged.

    Rows are told apart by doc_id and text, so an id that stands for several texts loses
    only those that are copies. Of rows that repeat both, one stays.
    """
    rows = exact_duplicates(documents).select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_text"), "kept")
    digest = F.sha2(lower_ascii(F.coalesce(F.col("text"), F.lit(""))), 256)

    def same(listed: DataFrame) -> Column:
        return documents["doc_id"].eqNullSafe(listed["_id"]) & (digest == listed["_text"])

    copies = rows.filter(~F.col("kept"))
    staying = documents.join(copies, same(copies), "left_anti")
    repeated = rows.filter("kept").groupBy("_id", "_text").count().filter("count > 1")
    once = (
        staying.join(repeated, same(repeated), "left_semi")
        .groupBy(F.col("doc_id").alias("_id"), digest.alias("_text"))
        .agg(F.first(F.struct(*[documents[name] for name in documents.columns])).alias("_row"))
        .select("_row.*")
    )
    return staying.join(repeated, same(repeated), "left_anti").unionByName(once)
