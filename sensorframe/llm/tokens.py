"""Token ids of whole texts from a public byte-level BPE vocabulary file."""

from __future__ import annotations

import os
import re
import struct

import numpy as np
from tokenizers import Tokenizer

#: The letters among PLAIN's characters; naming them is faster than asking for the class of each.
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏͰ-ͳΑ-ΡΣ-ωА-я"
#: How the vocabulary splits a text before merging; each piece is encoded by itself.
SPLIT = re.compile(rf" ?[{LETTERS}]+| ?[0-9]+|'(?:s|t|re|ve|m|ll|d)| ?[^\s{LETTERS}0-9]+|\s+(?!\S)|\s+")
#: Pieces that take part in a text whose characters the two splitting rules may class differently go through the library.
PLAIN = re.compile(r"[\t\n\r\x20-\x7E¡-©«-¬®-±¿-ɏͰ-ͳΑ-ΡΣ-ωА-я–-…]*")
MEMO = 1_000_000  # pieces remembered by a worker; beyond that it starts afresh


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(other)}


class TokenEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids; strings of special tokens are ordinary text.

    A text is split as the vocabulary splits it, and the library merges each distinct piece once.
    """

    def __init__(self, path: str) -> None:
        self.whole = Tokenizer.from_file(path)
        self.whole.encode_special_tokens = True
        self.merge = self.whole.model.tokenize
        self.letters = byte_letters()
        self.memo: dict[str, bytes] = {}

    def piece(self, piece: str) -> bytes:
        if len(self.memo) >= MEMO:
            self.memo.clear()
        tokens = self.merge(piece.encode().decode("latin-1").translate(self.letters))
        ids = self.memo[piece] = struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])
        return ids

    def encode(self, text: str) -> bytes:
        """The text's ids, four bytes each."""
        if not PLAIN.fullmatch(text):
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        known, piece = self.memo.get, self.piece
        return b"".join([known(p) or piece(p) for p in SPLIT.findall(text)])


_ENCODERS: dict[str, TokenEncoder] = {}


def encoder(path: str) -> TokenEncoder:
    """This worker's encoder for a vocabulary file."""
    if path not in _ENCODERS:
        _ENCODERS[path] = TokenEncoder(path)
    return _ENCODERS[path]


def vocabulary(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Path of a vocabulary file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
