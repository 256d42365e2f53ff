"""Documents packed into training sequences of a fixed length.

Tasks turn texts into token ids and cut each document into full sequences and a
remainder. A full sequence stands alone. The remainders are dealt at random into groups of bounded size, and
each group is packed on its own by first-fit decreasing: longest first, each into
the first sequence with room, found in a tournament tree over the room that is
left. Only lengths and checksums are shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.bpe import piece_encoder, token_ranks
from clicktrail.llm.common import stored, text_bytes

END_OF_DOCUMENT = 1
#: Remainders packed together on average; more would fill sequences no better.
GROUP_DOCUMENTS = 10_000

PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
PACKED = f"{PIECES}, sequence_id bigint, offset bigint"


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each length its bin and its offset there; bins are numbered from 0."""
    n = len(lengths)
    bins, offsets = np.zeros(n, "i8"), np.zeros(n, "i8")
    leaves = 1 << max(0, n - 1).bit_length()
    room = [capacity] * (2 * leaves)  # room[i] is the most that any bin below node i has left
    for i in np.argsort(-lengths, kind="stable").tolist():
        size, node = int(lengths[i]), 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[i], offsets[i] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def pack_documents(
    documents: DataFrame, sequence_length: int = 2048, ranks_path: str | None = None
) -> DataFrame:
    """One row per piece of a document: where it starts, and its sequence and offset there.

    A document is the ids of its text followed by one end mark. A NULL or empty text
    is the end mark alone. Every id lies in exactly one piece. Repeated rows are
    packed each. An empty table gives no rows. Other columns are ignored.
    """
    spark = documents.sparkSession
    ranks = spark.sparkContext.broadcast(token_ranks(ranks_path))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(ranks.value)
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encoder.ids(text.as_py().decode("utf-8", "replace")) + end
                total = len(ids) // 4
                for start in range(0, total, sequence_length):
                    piece = ids[4 * start : 4 * (start + sequence_length)]
                    rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), total))
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.record_batch(
                [pa.array(c, pa.int64()) for c in columns],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens"],
            )

    def pack(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["doc_id", "start", "ids_crc32"], ignore_index=True)
        bins, offsets = first_fit_decreasing(pieces["length"].to_numpy(), sequence_length)
        return pieces.drop(columns="group").assign(sequence_id=(key[0] << 32) + bins, offset=offsets)

    pieces = stored(documents.select("doc_id", text_bytes().alias("text")).mapInArrow(cut, PIECES), "document-pieces")
    is_full = F.col("length") == sequence_length
    remainders = pieces.filter(~is_full)
    groups = max(1, round(remainders.count() / GROUP_DOCUMENTS))
    group = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups))
    packed = remainders.withColumn("group", group).groupBy("group").applyInPandas(pack, PACKED)
    alone = F.lit(groups << 32) + F.monotonically_increasing_id()  # above the numbers of all groups
    full = pieces.filter(is_full).select("*", alone.alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))
    return packed.unionByName(full)
