"""Encode texts piece by piece, so that each distinct piece is tokenised once."""

from __future__ import annotations

from collections.abc import Callable

import regex

#: Splits text into the pieces that byte-level BPE encodes separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces remembered by a worker, and the length up to which they are.
MAX_PIECES, MAX_LENGTH = 400_000, 64


class PieceEncoder:
    """Encodes texts with a function for lists of pieces, and remembers the ids of short pieces.

    Ids are packed as little-endian unsigned 32-bit integers.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], pattern: str = SPLIT_PATTERN) -> None:
        self.encode, self.split, self.known = encode, regex.compile(pattern).findall, {}

    def __call__(self, texts: list[str]) -> list[bytes]:
        split = [self.split(text) for text in texts]
        if len(self.known) > MAX_PIECES:
            self.known.clear()
        known = self.known
        new = list({piece for pieces in split for piece in pieces if piece not in known})
        ids = dict(zip(new, self.encode(new), strict=True)) if new else {}
        known.update(ids)
        out = [b"".join(map(known.__getitem__, pieces)) for pieces in split]
        for piece in new:
            if len(piece) > MAX_LENGTH:
                del known[piece]
        return out
