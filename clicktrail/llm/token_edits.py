"""Token counts kept current while documents are edited.

Each document is a segment tree: its leaves are runs of pre-tokens, and every node
knows the characters and tokens below it. An edit finds the leaves it touches from
the character sums, re-encodes only their text, with neighbours where a token
could now reach across, and updates the sums above.

The leaves can be kept as a table between rounds of edits, so that a later round
encodes only what it touches.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.bpe import SAFE_CUT, PieceEncoder, piece_encoder, token_ranks

#: Pre-token pieces in a leaf: how much an edit re-encodes at least.
LEAF_PIECES = 32


def cut_leaves(encoder: PieceEncoder, text: str) -> list[tuple[str, int]]:
    """A text as runs of `LEAF_PIECES` pieces, each with its token count."""
    pieces = encoder.pieces(text)
    counts = [len(ids) // 4 for ids in encoder.encoded(pieces)]
    starts = range(0, len(pieces), LEAF_PIECES)
    return [("".join(pieces[i : i + LEAF_PIECES]), sum(counts[i : i + LEAF_PIECES])) for i in starts]


class TokenTree:
    """A text with its token count, under edits."""

    def __init__(self, encoder: PieceEncoder, leaves: list[tuple[str, int]]) -> None:
        self.encoder = encoder
        self.texts = [text for text, _ in leaves] or [""]
        self.size = 1 << (len(self.texts) - 1).bit_length()
        self.chars, self.tokens = [0] * (2 * self.size), [0] * (2 * self.size)
        for leaf, (text, tokens) in enumerate(leaves):
            self.chars[self.size + leaf] = len(text)
            self.tokens[self.size + leaf] = tokens
        for node in range(self.size - 1, 0, -1):
            self._add_up(node)
        self.encoded_chars = 0
        self.changed: set[int] = set()

    @classmethod
    def of_text(cls, encoder: PieceEncoder, text: str) -> TokenTree:
        return cls(encoder, cut_leaves(encoder, text))

    def leaves(self) -> list[tuple[str, int]]:
        """The text's leaves with their token counts; those that edits have made are cut to the usual size."""
        found = []
        for leaf, text in enumerate(self.texts):
            if leaf in self.changed:
                found += cut_leaves(self.encoder, text)
            elif text:
                found.append((text, self.tokens[self.size + leaf]))
        return found

    @property
    def n_tokens(self) -> int:
        return self.tokens[1]

    def _add_up(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def _leaf(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf starts; the last one for the text's end."""
        node, start = 1, 0
        while node < self.size:
            node *= 2
            if position - start >= self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node - self.size, start

    def _neighbour(self, leaf: int, step: int) -> int | None:
        leaf += step
        while 0 <= leaf < len(self.texts) and not self.texts[leaf]:
            leaf += step
        return leaf if 0 <= leaf < len(self.texts) else None

    def replace(self, start: int, end: int, text: str) -> None:
        """Put `text` in place of the characters from `start` to before `end`."""
        start = max(0, min(start, self.chars[1]))
        end = max(start, min(end, self.chars[1]))
        first, begins = self._leaf(start)
        last, _ = self._leaf(max(start, end - 1))
        region = "".join(self.texts[first : last + 1])
        region = region[: start - begins] + text + region[end - begins :]
        touched = set(range(first, last + 1))
        while (left := self._neighbour(first, -1)) is not None and not self._parts(self.texts[left], region):
            region, first = self.texts[left] + region, left
            touched.add(left)
        while (right := self._neighbour(last, 1)) is not None and not self._parts(region, self.texts[right]):
            region, last = region + self.texts[right], right
            touched.add(right)
        self.encoded_chars += len(region)
        self.changed = self.changed - touched | {first}
        for leaf in touched:
            self.texts[leaf] = region if leaf == first else ""
            self.chars[self.size + leaf] = len(self.texts[leaf])
            self.tokens[self.size + leaf] = len(self.encoder.ids(region)) // 4 if leaf == first else 0
        nodes = {(self.size + leaf) // 2 for leaf in touched} - {0}
        while nodes:
            for node in nodes:
                self._add_up(node)
            nodes = {node // 2 for node in nodes} - {0}

    @staticmethod
    def _parts(left: str, right: str) -> bool:
        """Whether no token can reach from one text into the next."""
        return bool(left and right) and SAFE_CUT.search(left[-1] + right[0]) is not None


EDITS = "array<struct<start: bigint, end: bigint, text: string>>"
LEAVES = "array<struct<text: string, n_tokens: bigint>>"
COUNTS = "n_edits bigint, n_tokens_before bigint, n_tokens bigint, n_chars_encoded bigint"


def edit_tree(tree: TokenTree, edits: list[dict | None] | None) -> tuple[int, int, int, int]:
    """Apply edits to a tree, in order; return the values of COUNTS."""
    before, edits = tree.n_tokens, [e for e in edits or [] if e]
    for edit in edits:
        start, end = edit["start"] or 0, edit["end"]
        tree.replace(start, start if end is None else end, edit["text"] or "")
    return len(edits), before, tree.n_tokens, tree.encoded_chars


def batch_of(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema.names)


def count_tokens_under_edits(documents: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Token counts of documents before and after their `edits`, without keeping the trees.

    `edits` is an array of (start, end, text), applied in order: each puts a text in place
    of the characters from start to before end of the document as it then is. Positions
    outside the document mean its nearest end. NULL texts, edits and replacements count as
    empty. Repeated rows are counted each; other columns are ignored.

    Columns: doc_id, n_edits, n_tokens_before, n_tokens, n_chars_encoded (re-encoded for the edits).
    """
    ranks = documents.sparkSession.sparkContext.broadcast(token_ranks(ranks_path))
    names = ["doc_id", *[column.split()[0] for column in COUNTS.split(", ")]]
    schema = pa.schema([(name, pa.int64()) for name in names])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(ranks.value)
        for batch in batches:
            columns = batch["doc_id"].to_pylist(), batch["text"], batch["edits"].to_pylist()
            rows = [
                (doc_id, *edit_tree(TokenTree.of_text(encoder, text.as_py() or ""), edits))
                for doc_id, text, edits in zip(*columns)
            ]
            yield batch_of(rows, schema)

    edited = documents.select(F.col("doc_id").cast("bigint"), "text", F.col("edits").cast(EDITS).alias("edits"))
    return edited.mapInArrow(count, f"doc_id bigint, {COUNTS}")


def token_trees(documents: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """The token tree of every document as a table to keep: doc_id, leaves (text, n_tokens).

    NULL and empty texts have no leaves. Repeated rows have a tree each.
    """
    no_leaves = documents.select("doc_id", F.array().cast(LEAVES).alias("leaves"), F.array(F.struct(
        F.lit(0).alias("start"), F.lit(0).alias("end"), F.coalesce(F.col("text"), F.lit("")).alias("text")
    )).alias("edits"))
    return edit_token_trees(no_leaves, ranks_path).select("doc_id", "leaves")


def edit_token_trees(trees: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Kept trees (doc_id, leaves) after one more round of `edits`, with the same counts as above.

    Only the leaves that edits touch are encoded again. Edits are as for
    `count_tokens_under_edits`; NULL leaves are an empty text. The `leaves` returned are
    the input of the next round.
    """
    ranks = trees.sparkSession.sparkContext.broadcast(token_ranks(ranks_path))
    leaf = pa.struct([("text", pa.string()), ("n_tokens", pa.int64())])
    names = [column.split()[0] for column in COUNTS.split(", ")]
    schema = pa.schema([("doc_id", pa.int64()), ("leaves", pa.list_(leaf)), *[(name, pa.int64()) for name in names]])

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(ranks.value)
        for batch in batches:
            rows = []
            for doc_id, leaves, edits in zip(*(batch[name].to_pylist() for name in ("doc_id", "leaves", "edits"))):
                tree = TokenTree(encoder, [(known["text"], known["n_tokens"]) for known in leaves or []])
                counts = edit_tree(tree, edits)
                rows.append((doc_id, [{"text": text, "n_tokens": n} for text, n in tree.leaves()], *counts))
            yield batch_of(rows, schema)

    edited = trees.select(F.col("doc_id").cast("bigint"), F.col("leaves").cast(LEAVES).alias("leaves"), F.col("edits").cast(EDITS).alias("edits"))
    return edited.mapInArrow(edit, f"doc_id bigint, leaves {LEAVES}, {COUNTS}")
