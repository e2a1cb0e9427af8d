"""Byte-level BPE over whole texts at the price of their distinct words.

Byte-level vocabularies split a text before a space that a visible character
follows, and never merge across such a place.  A text is therefore encoded
word by word, and each worker remembers the words that it has met.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import regex

# Splits a text into the pieces that are merged separately.
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# A space followed by a visible character always begins a piece.
WORD_START = re.compile(r" (?=\S)")
SPACE_PAIRS = [" " + chr(i) for i in range(0x3001) if chr(i).isspace()]


def split_words(text: str) -> list[str]:
    """``text`` cut at every space that a visible character follows, without those spaces."""
    if text.endswith(" ") or any(pair in text for pair in SPACE_PAIRS):
        return WORD_START.split(text)
    return text.split(" ")


class WordEncoder:
    """Encodes whole texts to little-endian 32-bit ids with ``encode``, called once per distinct word.

    It forgets all words when they take about ``limit`` bytes, so its memory is
    bounded; frequent words are soon back.
    """

    def __init__(self, encode: Callable[[str], bytes], limit: int = 100_000_000):
        self.encode, self.limit, self.held = encode, limit, 0
        self.ending = lru_cache(10_000)(encode)
        self.known: dict[str, bytes] = {}  # a plain dict of plain values, which the garbage collector skips

    def word(self, word: str) -> bytes:
        """The ids of a new ``word`` with its leading space."""
        stem = word.rstrip(".,;:!?")
        if stem != word and stem.isalpha():  # letters and what follows them are never merged
            return (self.known.get(stem) or self.word(stem)) + self.ending(word[len(stem) :])
        ids = self.encode(" " + word)
        if len(word) <= 100:  # long strings are rare and would not come again
            if self.held >= self.limit:
                self.known.clear()
                self.held = 0
            self.known[word] = ids
            self.held += len(word) + len(ids) + 150  # what Python adds to both and to their place
        return ids

    def ids(self, text: str) -> bytes:
        """The ids of the whole ``text``."""
        first, *rest = split_words(text)
        known, new = self.known.get, self.word
        return self.encode(first) + b"".join([known(word) or new(word) for word in rest])


def pieces(text: str) -> list[str]:
    """The pieces of ``text`` that are merged separately."""
    return [text] if text.removeprefix(" ").isalpha() else PIECES.findall(text)


def byte_characters() -> dict[int, str]:
    """The printable character that byte-level vocabulary files write for each byte.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the code points from 256 on, in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


def library_encoder(tokenizer_json: str) -> WordEncoder:
    """An encoder for a byte-level BPE vocabulary of the tokenizers library, given as the text of its JSON file.

    Strings of special tokens inside a text are encoded as ordinary text.
    """
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    model = Tokenizer.from_str(tokenizer_json).model
    characters = byte_characters()

    def written(piece: str) -> str:
        if piece.isascii() and piece.isprintable():  # only the space has another character
            return piece.replace(" ", characters[32])
        return piece.encode().decode("latin-1").translate(characters)

    def encode(text: str) -> bytes:
        return array("I", [token.id for piece in pieces(text) for token in model.tokenize(written(piece))]).tobytes()

    return WordEncoder(encode)
