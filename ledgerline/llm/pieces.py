"""Byte-level BPE over whole texts, each distinct piece encoded once.

Byte-level BPE first splits a text by a pattern and never merges across the parts. Where a
blank stands between two characters that are not white space, such a part always begins.
Cutting there gives the same ids as the whole text, bounds the memory a very long text
needs, and lets repeated words be looked up instead of encoded again.
"""

from __future__ import annotations

import base64
import os
import re
import string
from array import array
from collections.abc import Callable
from functools import lru_cache

# Splits a text into the parts that are merged separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

KEPT_PIECES = 500_000  # pieces remembered by a worker before it starts afresh
KEPT_LENGTH = 64  # longer pieces are encoded each time

_CUT = re.compile(r"(?<=\S)(?= \S)")
# The split pattern for texts of ASCII characters only.
_ASCII_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.ASCII)
_MARKS = frozenset(string.punctuation) - {"'"}


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in plain)
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(others)}


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ids of a rank file: a base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def tokenizer_from_ranks(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
    """A tokenizer that merges neighbours in the order of their joint token's rank."""
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    names = byte_characters()
    named = {token: "".join(map(names.__getitem__, token)) for token in ranks}
    merges = [
        (named[token[:k]], named[token[k:]])
        for token in sorted(ranks, key=ranks.get)
        for k in range(1, len(token))
        if token[:k] in ranks and token[k:] in ranks and max(ranks[token[:k]], ranks[token[k:]]) < ranks[token]
    ]
    tokenizer = Tokenizer(models.BPE(vocab={named[t]: r for t, r in ranks.items()}, merges=merges))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(pattern), "isolated"),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
    ])
    return tokenizer


def load_tokenizer(path: str):
    """A byte-level BPE tokenizer from a ``.json`` file or a file of ranks."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one core
    if path.endswith(".json"):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        return tokenizer
    return tokenizer_from_ranks(read_ranks(path))


class _LooseSpace(Exception):
    """A text has white space that is not a single blank between words."""


class _Found(dict):
    """What ``find`` gives for a text, found when first asked for. Long texts are not kept."""

    def __init__(self, find: Callable[[str], bytes]):
        self._find = find

    def __missing__(self, text: str) -> bytes:
        ids = self._find(text)
        if len(text) <= KEPT_LENGTH:
            self[text] = ids
        return ids


class PieceEncoder:
    """Encodes texts with a byte-level BPE tokenizer to unsigned 32-bit little-endian ids."""

    def __init__(self, tokenizer, kept: int = KEPT_PIECES):
        self.tokenizer, self._model, self._kept = tokenizer, tokenizer.model, kept
        self._names = {b: ord(c) for b, c in byte_characters().items()}
        self._after_blank = _Found(self._word_ids)  # a word to the ids of the blank and the word
        self._whole = _Found(self._ids)
        self._parts = _Found(self._merged)  # what words are split into

    def __call__(self, text: str) -> bytes:
        if not text:
            return b""
        if len(self._after_blank) + len(self._whole) + len(self._parts) > self._kept:
            for found in (self._after_blank, self._whole, self._parts):
                found.clear()
        first, *rest = text.split(" ")
        if not first or first[-1].isspace():
            return self._by_cuts(text)
        try:
            return b"".join([self._ids(first), *map(self._after_blank.__getitem__, rest)])
        except _LooseSpace:
            return self._by_cuts(text)

    def _by_cuts(self, text: str) -> bytes:
        """The same for texts with runs of white space."""
        return b"".join(map(self._whole.__getitem__, _CUT.split(text)))

    def _word_ids(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _LooseSpace
        return self._ids(" " + word)

    def _ids(self, piece: str) -> bytes:
        """Ids of a piece. Letters alone, or with one mark after them, need no pattern."""
        word = piece[1:] if piece[0] == " " else piece
        if word.isalpha():
            return self._merged(piece)
        if word[:-1].isalpha() and word[-1] in _MARKS:
            return self._merged(piece[:-1]) + self._parts[word[-1]]
        if piece.isascii():
            return b"".join(map(self._parts.__getitem__, _ASCII_PARTS.findall(piece)))
        left, line, right = piece.partition("\n")
        if line and left.strip() and right and not left[-1].isspace() and not right[0].isspace():
            return self._ids(left) + self._merged(line) + self._ids(right)
        return array("I", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()

    def _merged(self, part: str) -> bytes:
        """Ids of one part that the pattern would not split."""
        if not part.isascii():
            part = part.encode().decode("latin-1")
        return array("I", [x.id for x in self._model.tokenize(part.translate(self._names))]).tobytes()


@lru_cache(maxsize=1)
def piece_encoder(tokenizer_path: str) -> PieceEncoder:
    """An encoder that all tasks of a worker share, with the pieces it remembers."""
    return PieceEncoder(load_tokenizer(tokenizer_path))
