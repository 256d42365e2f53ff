"""Token ids of a published byte-level BPE vocabulary, at the speed of a dictionary.

The vocabulary's own split pattern always breaks between a visible character and
a space, tab or line break, whatever stands around it. So a text may be cut there
and each piece encoded alone, and pieces that come again are looked up.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from array import array

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How the vocabulary splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces remembered by one Python worker at most (about 200 bytes each).
REMEMBERED = 800_000

PIECE = re.compile(r"\s*\S+|\s+")
#: Longer pieces are cut at long runs of white space (all that the vocabulary takes for it), and not remembered.
LONG_PIECE = 10_000
SPACE_RUN = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")
#: For texts with other white space, at which libraries may differ.
UNUSUAL_SPACE = re.compile(r"[^\S \t\r\n]")
SAFE_CUT = re.compile(r"(?<=\S)(?=[ \t\r\n])")


def token_ranks(path: str | None = None) -> bytes:
    """The vocabulary: a line for each token's bytes and id; by default the file in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        return f.read()


@functools.lru_cache(maxsize=1)
def piece_encoder(ranks: bytes) -> PieceEncoder:
    """The worker's encoder, which keeps what it remembers from task to task."""
    return PieceEncoder(ranks)


class PieceEncoder:
    """Encodes texts piece by piece and remembers the ids of pieces seen.

    Names of special tokens in a text are ordinary text.
    """

    def __init__(self, ranks: bytes) -> None:
        import tiktoken

        lines = (line.split() for line in ranks.splitlines())
        merges = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.encoding = tiktoken.Encoding("pieces", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})
        self.unsplit = tiktoken.Encoding("runs", pat_str="(?s:.+)", mergeable_ranks=merges, special_tokens={})
        self.known: dict[str, bytes] = {}

    def pieces(self, text: str) -> list[str]:
        """The text cut where tokens always end."""
        return SAFE_CUT.split(text) if UNUSUAL_SPACE.search(text) else PIECE.findall(text)

    def long_piece(self, piece: str) -> list[int]:
        """The ids of a piece whose runs of white space may be too long for the split pattern.

        The pattern keeps such a run together but for its last character, which may open the next word.
        """
        ids, at = [], 0
        for run in SPACE_RUN.finditer(piece):
            ids += self.encoding.encode_ordinary(piece[at : run.start()])
            at = run.end() if run.end() == len(piece) else run.end() - 1
            ids += self.unsplit.encode_ordinary(piece[run.start() : at])
        return ids + self.encoding.encode_ordinary(piece[at:])

    def encoded(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece as unsigned 32-bit numbers."""
        known, encode = self.known, self.encoding.encode_ordinary
        if len(known) > REMEMBERED:
            known.clear()
        found = []
        for piece in pieces:
            ids = known.get(piece)
            if ids is None and len(piece) > LONG_PIECE:
                ids = array("I", self.long_piece(piece)).tobytes()
            elif ids is None:
                ids = known[piece] = array("I", encode(piece)).tobytes()
            found.append(ids)
        return found

    def ids(self, text: str) -> bytes:
        return b"".join(self.encoded(self.pieces(text)))
