"""Benchmark passages found in training documents by a prefix-filtered join.

Every item is a set of windows of consecutive words, and a document is
contaminated by a window only if it holds all the window's shingles. So it is
enough to look for one shingle per window, its prefix: the one that is rarest in
the documents. A hit fixes where the window would have to start; length and
position rule out those that would stick out of the document, and the rest are
compared word for word.

The benchmark's windows are taken to the documents in blocks of bounded size, so a
benchmark of any size fits. A block writes only what it found; the last one adds that to
its own finds. With one block documents are never shuffled.
"""

from __future__ import annotations

import functools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.common import stored, text_bytes

#: Words are runs of a-z, 0-9 and anything beyond ASCII, after lower-casing A-Z.
WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32
    for b in range(256)
)
SHINGLE_WORDS = 3
#: Windows sent to the tasks at once (a few hundred bytes each).
BLOCK_WINDOWS = 100_000


def words(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


def shingles(tokens: list[bytes], size: int) -> Iterator[tuple[bytes, ...]]:
    return zip(*(tokens[i:] for i in range(size)))


def item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """item_id and window (its words joined by spaces) for every window of every item."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {
                (item, b" ".join(tokens[i : i + window_words]))
                for item, text in zip(batch["item_id"].to_pylist(), batch["text"].to_pylist())
                if (tokens := words(text))
                for i in range(max(1, len(tokens) - window_words + 1))
            }
            yield pa.record_batch(
                [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.binary())],
                ["item_id", "window"],
            )

    texts = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), text_bytes().alias("text")
    )
    return texts.mapInArrow(cut, "item_id string, window binary").distinct()


def shingle_counts(documents: DataFrame, wanted: set[tuple[bytes, ...]]) -> dict[tuple[bytes, ...], int]:
    """How often each wanted shingle occurs in all documents."""
    order = sorted(wanted)
    sizes = sorted({len(s) for s in wanted})
    shared = documents.sparkSession.sparkContext.broadcast({s: i for i, s in enumerate(order)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, seen = shared.value, defaultdict(int)
        for batch in batches:
            for text in batch["text"]:
                tokens = words(text.as_py())
                for size in sizes:
                    for s in filter(number.__contains__, shingles(tokens, size)):
                        seen[number[s]] += 1
        yield pa.record_batch(
            [pa.array(list(seen), pa.int64()), pa.array(list(seen.values()), pa.int64())], ["shingle", "n"]
        )

    texts = documents.select(text_bytes("document.text").alias("text"))
    counted = texts.mapInArrow(count, "shingle bigint, n bigint")
    totals = counted.groupBy("shingle").agg(F.sum("n").alias("n")).collect()  # a row per wanted shingle at most
    return {order[row["shingle"]]: row["n"] for row in totals}


def prefix_index(rows: list, documents: DataFrame) -> dict:
    """Windows by their rarest shingle: shingle -> [(its place in the window, window words, items)]."""
    items = defaultdict(list)
    for row in rows:
        items[bytes(row["window"])].append(row["item_id"])
    cut = {window: window.split() for window in items}
    parts = {w: list(shingles(tokens, min(SHINGLE_WORDS, len(tokens)))) for w, tokens in cut.items()}
    counts = shingle_counts(documents, {s for found in parts.values() for s in found})
    index = defaultdict(list)
    for window, found in parts.items():
        place = min(range(len(found)), key=lambda i: (counts.get(found[i], 0), found[i]))
        if counts.get(found[place], 0):
            index[found[place]].append((place, cut[window], items[window]))
    return dict(index)


def search(documents: DataFrame, index: dict) -> DataFrame:
    """Adds one block's finds to rows of `document`, `hits` (a byte per word, 1 if hit) and `items`."""
    shared = documents.sparkSession.sparkContext.broadcast(index)
    sizes = sorted({len(s) for s in index})

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = shared.value
        for batch in batches:
            all_hits, all_items = [], []
            texts = batch["document"].field("text").cast(pa.binary()).fill_null(b"")
            for text, before, known in zip(texts, batch["hits"], batch["items"]):
                tokens = words(text.as_py())
                hits, items = bytearray(before.as_py() or bytes(len(tokens))), set(known.as_py())
                for size in sizes:
                    places = [i for i, s in enumerate(shingles(tokens, size)) if s in windows]
                    for i in places:
                        for place, window, of in windows[tuple(tokens[i : i + size])]:
                            start, end = i - place, i - place + len(window)
                            if start >= 0 and end <= len(tokens) and tokens[start:end] == window:
                                hits[start:end] = b"\1" * len(window)
                                items.update(of)
                all_hits.append(bytes(hits))
                all_items.append(sorted(items))
            columns = {name: batch[name] for name in batch.schema.names}
            columns |= {"hits": pa.array(all_hits, pa.binary()), "items": pa.array(all_items, pa.list_(pa.string()))}
            yield pa.record_batch(list(columns.values()), list(columns))

    return documents.mapInArrow(find, documents.schema)


FINDS = "text_key string, hits binary, items array<string>"


def text_key(text: str) -> Column:
    """Equal texts have equal finds."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256).alias("text_key")


def merged_finds(finds: pd.DataFrame) -> pd.DataFrame:
    """What several blocks found in one text; copies of a text repeat what they found."""
    hits = functools.reduce(np.bitwise_or, (np.frombuffer(h, "u1") for h in finds["hits"]))
    items = sorted(set().union(*finds["items"]))
    return pd.DataFrame({"text_key": finds["text_key"][:1], "hits": [hits.tobytes()], "items": [items]})


def contaminated_words(documents: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """Every document row with the words that benchmark windows cover.

    A window is `window_words` consecutive words of an item, or all words of a shorter
    one; items without words have none. NULL texts have no words. A NULL item_id is
    named ''. Repeated items and documents are judged each. Either table may be empty.

    Columns: document (a struct of the row as it was), n_words, n_hit, items (sorted).
    """
    found = documents.select(
        F.struct("*").alias("document"),
        F.lit(b"").alias("hits"),
        F.array().cast("array<string>").alias("items"),
    )
    windows = stored(item_windows(benchmark, window_words), "benchmark-windows")
    blocks = max(1, -(-windows.count() // BLOCK_WINDOWS))
    finds = []
    for block in range(blocks):
        own = F.pmod(F.xxhash64("item_id", "window"), F.lit(blocks)) == block
        index = prefix_index(windows.filter(own).collect(), found)
        if block < blocks - 1:
            hit = search(found, index).filter(F.size("items") > 0)
            finds.append(stored(hit.select(text_key("document.text"), "hits", "items"), "benchmark-finds"))
    if finds:
        known = functools.reduce(DataFrame.unionByName, finds).groupBy("text_key").applyInPandas(merged_finds, FINDS)
        texts = found.select("document", text_key("document.text"))
        found = texts.join(known, "text_key", "left").select(
            "document", F.coalesce("hits", F.lit(b"")).alias("hits"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
        )
    found = search(found, index)
    hit = F.octet_length(F.translate(F.col("hits").cast("string"), "\0", ""))
    return found.select(
        "document",
        F.octet_length("hits").cast("bigint").alias("n_words"),
        hit.cast("bigint").alias("n_hit"),
        "items",
    )


def without_contaminated(documents: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """The documents without any benchmark passage, with all their columns unchanged."""
    return contaminated_words(documents, benchmark, window_words).filter("n_hit = 0").select("document.*")
