"""Subword tokenizers, and where texts may be cut without changing their tokens.

Both tokenizers encode a part of a text as it stands within the whole, so a part that recurs needs
encoding only once.  They are made from a vocabulary file's bytes, which are small enough to travel
with a task; the file itself is read by the driver alone.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from pathlib import Path

import sentencepiece
import tiktoken
import tokenizers

# Letters: word characters but digits, the underscore and superscript digits.
LETTER = r"[^\W\d_²³¹]"
# Runs of letters, or of anything else, with the spaces before them.
PRETOKEN = re.compile(rf" *(?:{LETTER}+|(?:[^\w ]+|[\d_²³¹]+)+)| +")
# Words with the white space before them.  A carriage return doesn't end a word, since pieces may end with one.
WORD = re.compile(r"\s*\S+(?:\r\s*\S*)*|\s+")

# How byte-level vocabularies split a text before they merge bytes.
BYTE_LEVEL_PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters up to which a word takes the faster of two equal encoders.
SHORT_WORD = 200


def vocabulary(name: str, folder: str | None = None) -> bytes:
    """The vocabulary file ``name`` in ``folder``, or in the folder that ``TOKENIZER_DIR`` names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


class PieceTokenizer:
    """A SentencePiece model with byte fallback whose pieces don't go beyond a word."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.model.get_piece_size())
        self.bytes = [self._bytes_of(i) for i in ids]
        pieces = [self.bytes[i].decode() for i in ids if not self._is_special(i)]
        if self.model.normalize(" ﬁ  x ") != "▁▁ﬁ▁▁x▁" or any(
            "\n" in p or len(PRETOKEN.findall(p)) > 1 or len(WORD.findall(p)) > 1 for p in pieces
        ):
            raise ValueError("the model changes texts or has pieces that go beyond a word")
        self.lead = len(self.model.encode("\n"))

    def _is_special(self, i: int) -> bool:
        return self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i)

    def _bytes_of(self, i: int) -> bytes:
        piece = self.model.id_to_piece(i)
        if self.model.is_byte(i):
            return bytes([int(piece[3:-1], 16)])
        return b"" if self._is_special(i) else piece.replace("▁", " ").encode()

    def encode(self, parts: list[str]) -> list[list[int]]:
        """Token ids of parts of texts.  A text starts with a space of its own."""
        # The model puts a space before each text.  A line end keeps it away from the part.
        return [ids[self.lead :] for ids in self.model.encode(["\n" + p for p in parts], num_threads=1)]


class ByteTokenizer:
    """A byte-level BPE vocabulary whose tokens begin with white space or hold none."""

    def __init__(self, vocabulary: bytes):
        self.model = tokenizers.Tokenizer.from_buffer(vocabulary)
        self.model.encode_special_tokens = True  # their strings are plain text
        self.model.no_truncation()
        self.model.no_padding()
        # Byte-level vocabularies write printable bytes as themselves and the others, in order, from U+0100 on.
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        hidden = [b for b in range(256) if b not in shown]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        self.bytes = [b""] * self.model.get_vocab_size()
        for token, i in self.model.get_vocab().items():
            self.bytes[i] = bytes(byte_of[c] for c in token) if set(token) <= byte_of.keys() else token.encode()
        plain = json.loads(vocabulary)["model"]
        merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in plain["merges"]]
        if [plain["vocab"][m] for m in merged] != list(range(256, 256 + len(merged))):
            raise ValueError("the vocabulary's ids don't follow the order of its merges")
        ranks = {self.bytes[i]: i for i in plain["vocab"].values() if i < 256 + len(merged)}
        self.short = tiktoken.Encoding("short words", pat_str=BYTE_LEVEL_PARTS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, parts: list[str]) -> list[list[int]]:
        """Token ids of words of texts, as ``WORD`` finds them."""
        return [
            self.short.encode_ordinary(p) if len(p) <= SHORT_WORD else self.model.encode(p, add_special_tokens=False).ids
            for p in parts
        ]


@lru_cache(maxsize=4)
def piece_tokenizer(model: bytes) -> PieceTokenizer:
    """The tokenizer of a SentencePiece model, made once in each process."""
    return PieceTokenizer(model)


@lru_cache(maxsize=4)
def byte_tokenizer(vocabulary: bytes) -> ByteTokenizer:
    """The tokenizer of a byte-level BPE vocabulary in JSON, made once in each process."""
    return ByteTokenizer(vocabulary)
