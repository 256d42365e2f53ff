"""Near duplicates by SimHash fingerprints, found by hashing balls that meet in the middle.

Two fingerprints differ in at most r bits exactly when some value lies within r/2
bits of both. So every fingerprint stands for all its variants within r/2 bits,
and fingerprints that share a variant are linked. Variants are shuffled by their
leading bits: a fingerprint is sent once to each prefix its variants can have (29
for 128 prefixes and r = 4, instead of 2,081 variants), and the task that owns a
prefix spells out the variants there. Where many fingerprints share a variant,
each is linked to the least of them only, since all lie within r bits of each
other; a group of g copies gives fewer than g links, never g squared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.common import join_groups, stored, text_bytes
from clicktrail.llm.components import connected_components

HASH_SEED = 42
#: Variants that one task spells out at a time (8 bytes each, and as much again to sort them).
VARIANTS_AT_ONCE = 2_000_000


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit number; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(joined, "u1") == 32)
    size = min(shingle_words, len(words)) - 1
    starts = np.concatenate(([0], spaces + 1))[: len(words) - size].tolist()
    ends = np.concatenate((spaces, [len(joined)]))[size:].tolist()
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[i:j], HASH_SEED) for i, j in zip(starts, ends)])
    table = np.frombuffer(hashes, "u1").reshape(-1, 8)
    counts = np.zeros(64, "i8")
    for at in range(0, len(table), 50_000):
        counts += np.unpackbits(table[at : at + 50_000], axis=1).sum(axis=0, dtype="u4")
    return int.from_bytes(np.packbits(2 * counts > len(table)).tobytes(), "big", signed=True)


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, text_key and fingerprint (both bigint) of every row; NULL texts count as empty.

    The key tells apart rows that repeat a doc_id with another text.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), shingle_words) for text in batch["text"]]
            columns = [batch["doc_id"], batch["text_key"], pa.array(found, pa.int64())]
            yield pa.record_batch(columns, ["doc_id", "text_key", "fingerprint"])

    texts = documents.select(
        F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_key"), text_bytes().alias("text")
    )
    return texts.mapInArrow(hashed, "doc_id bigint, text_key bigint, fingerprint bigint")


def flips(bits: int, most: int) -> np.ndarray:
    """Every way to flip at most `most` of the lowest `bits` bits."""
    masks = [sum(1 << b for b in chosen) for n in range(most + 1) for chosen in combinations(range(bits), n)]
    return np.array(masks, "u8")


def linked(values: np.ndarray, left: np.ndarray, bits: int, radius: int) -> list[np.ndarray]:
    """Pairs of positions whose values share a variant of the lowest `bits` bits.

    `left` is how many bits each value may still flip. Too many variants are split
    by the next bit first.
    """
    if len(values) < 2:
        return []
    masks = {most: flips(bits, most) for most in np.unique(left).tolist()}
    size = sum(len(masks[most]) * int((left == most).sum()) for most in masks)
    if size > VARIANTS_AT_ONCE and bits > 1:
        found = []
        for side in (0, 1):
            rest = left - ((values >> np.uint64(bits - 1)) & np.uint64(1) != side)
            inside = np.flatnonzero(rest >= 0)
            found += [inside[x] for x in linked(values[inside], rest[inside], bits - 1, radius)]
        return found
    low = values & np.uint64((1 << bits) - 1)
    spelt, owner = [], []
    for most, mask in masks.items():
        own = np.flatnonzero(left == most)
        spelt.append((low[own][:, None] ^ mask).ravel())
        owner.append(np.repeat(own.astype("u4"), len(mask)))
    variants, owners = np.concatenate(spelt), np.concatenate(owner)
    order = np.argsort(variants, kind="stable")
    variants, owners = variants[order], owners[order]
    same = np.concatenate(([False], variants[1:] == variants[:-1]))
    head = np.maximum.accumulate(np.where(same, 0, np.arange(len(same))))
    pairs = np.unique(np.stack([owners[head[same]], owners[same]], axis=1), axis=0)
    apart = np.bitwise_count(values[pairs[:, 0]] ^ values[pairs[:, 1]])
    return [pairs[(apart <= radius) & (apart > 0)]]


def spanning_links(pairs: np.ndarray, n: int) -> np.ndarray:
    """For each of n nodes the least node it reaches through the pairs."""
    label = np.arange(n)
    while len(pairs):
        before = label.copy()
        low = np.minimum(label[pairs[:, 0]], label[pairs[:, 1]])
        np.minimum.at(label, pairs[:, 0], low)
        np.minimum.at(label, pairs[:, 1], low)
        label = label[label]
        if (before == label).all():
            break
    return label


def fingerprint_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most `radius` bits apart, directly or by others."""
    if radius < 0 or radius % 2:
        raise ValueError("the radius must be even: its half is how far variants reach from either side")
    half = radius // 2
    variants = distinct.count() * len(flips(64, half))
    prefix = min(32, max(1, (variants // VARIANTS_AT_ONCE).bit_length()))

    def within(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        values = np.sort(group["fingerprint"].to_numpy().view("u8"))
        left = half - np.bitwise_count((values >> np.uint64(64 - prefix)) ^ np.uint64(key[0])).astype("i8")
        found = linked(values, left, 64 - prefix, radius)
        label = spanning_links(np.concatenate(found) if found else np.empty((0, 2), "i8"), len(values))
        other = label != np.arange(len(values))
        return pd.DataFrame({"a": values[label[other]].view("i8"), "b": values[other].view("i8")})

    reach = F.array(*[F.lit(int(mask)) for mask in flips(prefix, half)])
    own = F.shiftrightunsigned("fingerprint", 64 - prefix)
    return (
        distinct.select("fingerprint", F.explode(reach).alias("flipped"))
        .select("fingerprint", own.bitwiseXOR(F.col("flipped")).alias("prefix"))
        .groupBy("prefix")
        .applyInPandas(within, "a bigint, b bigint")
        .distinct()
    )


def grouped(documents: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """The rows of `fingerprints` with the least doc_id that each is linked to, as component_id."""
    prints = stored(fingerprints(documents, shingle_words), "fingerprints")
    firsts = stored(
        prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies")),
        "fingerprint-firsts",
    )
    components = connected_components(fingerprint_links(firsts.select("fingerprint"), max_bits))
    linked_firsts = components.join(firsts, components["node"] == firsts["fingerprint"])
    least = linked_firsts.groupBy("component").agg(F.min("first").alias("least"))
    of_linked = linked_firsts.join(least, "component").select("fingerprint", "least")
    ids = firsts.join(of_linked, "fingerprint", "left").select(
        "fingerprint", "copies", F.coalesce("least", "first").alias("component_id")
    )
    return join_groups(prints, stored(ids, "fingerprint-groups"), "fingerprint", "copies").drop("copies")


def near_duplicates(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document: its fingerprint and the least doc_id it is linked to, over any number of links.

    Fingerprints link at `max_bits` (even) or fewer differing bits. A text of fewer words than a
    shingle is one shingle; a text without words, or NULL, has fingerprint zero and
    links like any other. Repeated rows give repeated results. A NULL doc_id is
    never a component's id while another doc_id is in it. Other columns are ignored.

    Columns: doc_id, fingerprint (16 hex digits), component_id.
    """
    return grouped(documents, shingle_words, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The first document of each group, with all its columns unchanged.

    An id that stands for several texts loses only those that are near copies of an
    earlier document. Rows without an id stay.
    """
    dropped = (
        grouped(documents, shingle_words, max_bits)
        .filter("doc_id <> component_id")
        .select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_text"))
    )
    same = (documents["doc_id"] == dropped["_id"]) & (F.xxhash64("text") == dropped["_text"])
    return documents.join(dropped, same, "left_anti")
