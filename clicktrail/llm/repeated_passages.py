"""Passages that repeat across documents, found by difference-cover anchors.

A passage of `window_words` words repeats if two documents share it word for word.
Comparing all windows would shuffle every word position. Instead, only short
anchor windows are hashed, at positions that fall on a difference cover modulo
`PERIOD`: for any two positions some shift below the period puts both on the cover.
Hence two equal passages of PERIOD + ANCHOR - 1 words or more always share an
anchor at the same place within them, wherever they stand in their documents.

1. Anchors are matched, which leaves the few positions where a repeat can be.
2. There the match is extended: the whole windows around shared anchors are
   compared, and the first document that holds each window is found.
3. Words under windows that an earlier document holds are removed.

Hashes travel packed, thousands to a row, dealt by their leading bits. Each task
first settles repeats among its own documents, so a passage found everywhere is
sent once per batch of documents, not once per document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.common import text_bytes

PERIOD = 7
COVER = (1, 2, 4)
ANCHOR_WORDS = 7
#: Text bytes whose hashes one group of a shuffle gathers, on average.
BUCKET_BYTES = 32_000_000
#: Stands for a NULL doc_id, below all others.
NO_ID = -(2**63)

#: Hashes with leading bits `bucket`: for each of the `docs` (key, order) `counts` entries of
#: a hash and a word position. Without hashes, positions are settled and only pass through.
PACKED = "bucket int, docs binary, counts binary, hashes binary, positions binary"
POSITIONS = "key bigint, found binary"


def word_hashes(words: list[bytes]) -> np.ndarray:
    """Two independent 64-bit hashes per word."""
    digest = xxhash.xxh3_128_digest
    return np.frombuffer(b"".join([digest(w) for w in words]), "<u8").reshape(-1, 2)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of `size` words, from the words' hashes."""
    n = len(hashes) - size + 1
    total = np.zeros(n, "u8")
    for i in range(size):
        total *= np.uint64(0x9E3779B97F4A7C15)
        total += hashes[i : i + n]
    total ^= total >> np.uint64(32)
    total *= np.uint64(0xD6E8FEB86659FD93)
    return total ^ (total >> np.uint64(32))


def packed(
    docs: np.ndarray, doc: np.ndarray, hashes: np.ndarray | None, positions: np.ndarray, bucket: np.ndarray
) -> Iterator[tuple]:
    """Rows of PACKED; entries come with the place of their document in `docs`, in its order."""
    order = np.argsort(bucket, kind="stable")
    edges = np.flatnonzero(np.diff(bucket[order])) + 1
    for own in np.split(order, edges) if len(order) else []:
        present, counts = np.unique(doc[own], return_counts=True)
        yield (
            int(bucket[own[0]]), docs[present].tobytes(), counts.astype("u4").tobytes(),
            hashes[own].tobytes() if hashes is not None else b"", positions[own].astype("u4").tobytes(),
        )


def batch_of(rows: list[tuple]) -> pa.RecordBatch:
    names = ["bucket", "docs", "counts", "hashes", "positions"]
    columns = list(zip(*rows)) if rows else [[]] * 5
    kinds = [pa.int32(), *[pa.binary()] * 4]
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def unpacked(group: pd.DataFrame, hash_type: np.dtype) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """docs (key, order), the document of each entry, hashes and positions of a group's rows."""
    docs = np.frombuffer(b"".join(group["docs"]), "i8").reshape(-1, 2)
    counts = np.frombuffer(b"".join(group["counts"]), "u4")
    hashes = np.frombuffer(b"".join(group["hashes"]), hash_type)
    return docs, np.repeat(np.arange(len(docs)), counts), hashes, np.frombuffer(b"".join(group["positions"]), "u4")


def entries(settled: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """docs, the document of each entry, and positions of rows without hashes."""
    docs, doc, _, positions = unpacked(settled, np.dtype("u4"))
    return docs, doc, positions


def to_documents(docs: np.ndarray, doc: np.ndarray, positions: np.ndarray, buckets: int) -> pd.DataFrame:
    """Settled positions on their way to the task that gathers their documents: rows of PACKED."""
    order = np.argsort(doc, kind="stable")
    doc, positions = doc[order], positions[order]
    rows = packed(docs, doc, None, positions, (docs[doc, 0] % buckets).astype("i4"))
    return pd.DataFrame(list(rows), columns=["bucket", "docs", "counts", "hashes", "positions"])


def by_document(group: pd.DataFrame) -> pd.DataFrame:
    """One row for each document of a group, with all its positions."""
    docs, doc, positions = entries(group)
    keys = docs[doc, 0]
    order = np.argsort(keys, kind="stable")
    edges = np.flatnonzero(np.diff(keys[order])) + 1
    parts = np.split(order, edges) if len(order) else []
    return pd.DataFrame({
        "key": np.array([keys[p[0]] for p in parts], "i8"), "found": [positions[p].tobytes() for p in parts]
    })


SEEN_ELSEWHERE = np.uint32(0xFFFFFFFF)


def anchors(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Every anchor of the documents; those shared within a batch are settled here and sent once."""
    for batch in batches:
        docs = np.stack([batch["key"].to_numpy(), batch["rank"].to_numpy()], axis=1)
        doc, hashes, positions = [], [], []
        for i, text in enumerate(batch["text"]):
            words = text.as_py().split()
            if len(words) >= PERIOD + ANCHOR_WORDS - 1:
                found = window_hashes(word_hashes(words)[:, 0], ANCHOR_WORDS)
                at = np.flatnonzero(np.isin(np.arange(len(found)) % PERIOD, COVER))
                hashes.append(found[at])
                positions.append(at.astype("u4"))
                doc.append(np.full(len(at), i, "u4"))
        if not hashes:
            continue
        doc, hashes, positions = np.concatenate(doc), np.concatenate(hashes), np.concatenate(positions)
        order = np.argsort(hashes, kind="stable")
        ordered = hashes[order]
        first = np.concatenate(([True], ordered[1:] != ordered[:-1]))
        alone = first & np.concatenate((first[1:], [True]))
        shared = np.sort(order[~alone])
        sent = order[first]
        marked = np.where(alone[first], positions[sent], SEEN_ELSEWHERE)
        sent, marked = sent[by := np.argsort(sent)], marked[by]
        place = ((hashes[sent] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype("i4")
        rows = list(packed(docs, doc[sent], hashes[sent].astype("u4"), marked, place))
        rows += packed(docs, doc[shared], None, positions[shared], (docs[doc[shared], 0] % buckets).astype("i4"))
        yield batch_of(rows)


def shared_anchors(group: pd.DataFrame, buckets: int) -> pd.DataFrame:
    """Positions of anchors that occur more than once; chance agreements are sorted out later."""
    settled = group["hashes"].str.len() == 0
    known = to_documents(*entries(group[settled]), buckets)
    docs, doc, hashes, positions = unpacked(group[~settled], np.dtype("u4"))
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    again = order[np.concatenate((same, [False])) | np.concatenate(([False], same))] if len(order) else order
    again = again[positions[again] != SEEN_ELSEWHERE]
    return pd.concat([known, to_documents(docs, doc[again], positions[again], buckets)])


WINDOW = np.dtype([("high", "<u8"), ("low", "<u4")])


def windows(batches: Iterator[pa.RecordBatch], buckets: int, size: int) -> Iterator[pa.RecordBatch]:
    """Whole windows around shared anchors; those that an earlier document of the batch holds are settled."""
    for batch in batches:
        docs = np.stack([batch["key"].to_numpy(), batch["rank"].to_numpy()], axis=1)
        doc, high, low, starts = [], [], [], []
        for i, (text, found) in enumerate(zip(batch["text"], batch["found"])):
            hashes = word_hashes(text.as_py().split())
            n = len(hashes) - size + 1
            at = np.frombuffer(found.as_py(), "u4").astype("i8")
            edges = np.zeros(len(hashes) + 1, "i8")
            np.add.at(edges, np.maximum(at - (size - ANCHOR_WORDS), 0), 1)
            np.add.at(edges, at + 1, -1)
            start = np.flatnonzero(np.cumsum(edges)[:n] > 0)
            starts.append(start)
            high.append(window_hashes(hashes[:, 0], size)[start])
            low.append(window_hashes(hashes[:, 1], size)[start].astype("u4"))
            doc.append(np.full(len(start), i, "u4"))
        doc, starts = np.concatenate(doc), np.concatenate(starts)
        hashes = np.empty(len(doc), WINDOW)
        hashes["high"], hashes["low"] = np.concatenate(high), np.concatenate(low)
        later = after_first(hashes, docs[doc, 1])
        sent, settled = np.flatnonzero(~later), np.flatnonzero(later)
        place = ((hashes["high"][sent] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype("i4")
        rows = list(packed(docs, doc[sent], hashes[sent], starts[sent], place))
        rows += packed(docs, doc[settled], None, starts[settled], (docs[doc[settled], 0] % buckets).astype("i4"))
        yield batch_of(rows)


def after_first(hashes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Which entries have a rank above the least rank of their hash."""
    if not len(hashes):
        return np.zeros(0, bool)
    order = np.lexsort((ranks, hashes["low"], hashes["high"]))
    ordered = hashes[order]
    first = np.concatenate(([True], ordered[1:] != ordered[:-1]))
    least = ranks[order][first][np.cumsum(first) - 1]
    later = np.empty(len(hashes), bool)
    later[order] = ranks[order] > least
    return later


def repeated_windows(group: pd.DataFrame, buckets: int) -> pd.DataFrame:
    """Starts of windows that a document with a smaller id holds."""
    settled = group["hashes"].str.len() == 0
    known = to_documents(*entries(group[settled]), buckets)
    docs, doc, hashes, starts = unpacked(group[~settled], WINDOW)
    later = after_first(hashes, docs[doc, 1])
    return pd.concat([known, to_documents(docs, doc[later], starts[later], buckets)])


def without_repeats(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The words that stay of each document."""
    for batch in batches:
        rows = []
        for text, found in zip(batch["text"], batch["found"]):
            words = text.as_py().split()
            kept = words
            if found.is_valid:
                starts = np.frombuffer(found.as_py(), "u4").astype("i8")
                edges = np.zeros(len(words) + size + 1, "i8")
                np.add.at(edges, starts, 1)
                np.add.at(edges, starts + size, -1)
                covered = np.cumsum(edges)[: len(words)] > 0
                kept = [words[i] for i in np.flatnonzero(~covered).tolist()]
            rows.append((len(words), len(words) - len(kept), b" ".join(kept)))
        counts = [pa.array([r[i] for r in rows], pa.int64()) for i in (0, 1)]
        yield pa.record_batch(
            [batch["doc_id"], *counts, pa.array([r[2] for r in rows], pa.binary())],
            ["doc_id", "n_words", "n_removed", "kept"],
        )


def remove_repeated_passages(documents: DataFrame, window_words: int = 13) -> DataFrame:
    """Each document without the passages that a document with a smaller doc_id also holds.

    Words are runs of anything but ASCII white space. A word goes if it lies in
    `window_words` consecutive words that also stand, in this order, in a document with
    a smaller doc_id, as the texts were given. Repeats within a document stay. A NULL
    text has no words; a NULL doc_id is smaller than any other. Rows that repeat a doc_id
    do not remove each other's words. Other columns are ignored.

    Columns: doc_id, n_words, n_removed, kept (the words left, joined by spaces, as UTF-8).
    """
    if window_words < PERIOD + ANCHOR_WORDS - 1:
        raise ValueError(f"windows need at least {PERIOD + ANCHOR_WORDS - 1} words to share an anchor")
    docs = documents.select(  # the same columns for both joins, so that texts are shuffled once
        F.xxhash64("doc_id", "text").alias("key"),
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("rank"),
        text_bytes().alias("text"),
    )
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES
    tasks = max(buckets, int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def matched(hashed: DataFrame, match: Callable[[pd.DataFrame, int], pd.DataFrame]) -> DataFrame:
        """The positions that `match` finds among equal hashes, by document."""
        dealt = hashed.repartition(tasks, "bucket")
        found = dealt.groupBy("bucket").applyInPandas(lambda group: match(group, buckets), PACKED)
        return found.repartition(tasks, "bucket").groupBy("bucket").applyInPandas(by_document, POSITIONS)

    shared = matched(docs.mapInArrow(lambda batches: anchors(batches, buckets), PACKED), shared_anchors)
    around = docs.join(shared, "key").mapInArrow(lambda batches: windows(batches, buckets, window_words), PACKED)
    repeated = matched(around, repeated_windows)
    return (
        docs.join(repeated, "key", "left")
        .select(F.nullif("rank", F.lit(NO_ID)).alias("doc_id"), "text", "found")
        .mapInArrow(
            lambda batches: without_repeats(batches, window_words),
            "doc_id bigint, n_words bigint, n_removed bigint, kept binary",
        )
    )
