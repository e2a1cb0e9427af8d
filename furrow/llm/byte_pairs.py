"""Byte-level BPE by longest matches and backtracking.

A sequence of tokens is what merging by rank would give exactly if every two
neighbours are what merging their joined bytes gives.  So a piece is covered
from left to right by the longest tokens that match, found in one pass of an
Aho-Corasick automaton; when a token doesn't go with its predecessor, the next
shorter match is tried, and then the predecessor is taken back.  Whether two
tokens go together is worked out once and remembered.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.words import WordEncoder, pieces
from furrow.sources.tables import read_table

PAIRS = 250_000  # of tokens, remembered in a worker
WORD_BYTES = 50_000_000  # of encoded words, remembered in a task
TEXTS = 500  # encoded at once; a batch of whole texts with all their ids would take much more memory


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes to id, from a rank file: base64 and rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


class Compatible(dict):
    """Whether two tokens stay apart when their joined bytes are merged, by ``left << 32 | right``; forgets all at ``PAIRS``."""

    def __init__(self, pairs: BytePairs):
        self.pairs = pairs

    def __missing__(self, key: int) -> bool:
        if len(self) >= PAIRS:
            self.clear()
        left, right = key >> 32, key & 0xFFFFFFFF
        tokens = self.pairs.tokens
        self[key] = found = self.pairs.merge(tokens[left] + tokens[right]) == [left, right]
        return found


class BytePairs:
    """A vocabulary whose token ids are merge ranks, with every single byte in it."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.automaton = ahocorasick.Automaton()  # takes text, so bytes go in as Latin-1
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), (len(token) - 1, rank))
        self.length = [len(self.tokens.get(rank, b"")) for rank in range(max(self.tokens) + 1)]
        self.automaton.make_automaton()
        self.compatible = Compatible(self)
        self.shorter = lru_cache(100_000)(self._shorter)

    def merge(self, text: bytes) -> list[int]:
        """The definition: join the neighbours of lowest rank, leftmost first, until none can be joined."""
        parts = [text[i : i + 1] for i in range(len(text))]
        while len(parts) > 1:
            found = [self.ranks.get(a + b, 1 << 40) for a, b in zip(parts, parts[1:])]
            best = min(found)
            if best == 1 << 40:
                break
            i = found.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[part] for part in parts]

    def _shorter(self, token: int) -> int | None:
        """The longest other token that ``token`` begins with."""
        text = self.tokens[token]
        return next((self.ranks[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.ranks), None)

    def encode_piece(self, piece: bytes) -> list[int]:
        """The ids of one piece, in time linear in its length."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        size, length, compatible = len(piece), self.length, self.compatible
        longest = [0] * size
        for end, (before, token) in self.automaton.iter(piece.decode("latin-1")):
            longest[end - before] = token  # a later end is a longer match
        ids: list[int] = []
        dead = bytearray(size + 1)  # places from which no valid sequence was found
        at, token = 0, longest[0]
        while at < size:
            while token is not None and (dead[at + length[token]] or (ids and not compatible[ids[-1] << 32 | token])):
                token = self.shorter(token)
            if token is None:
                dead[at] = 1
                token = ids.pop()
                at -= length[token]
            else:
                ids.append(token)
                at += length[token]
                token = longest[at] if at < size else None
        return ids

    def encoder(self) -> WordEncoder:
        """Encodes whole texts, each piece of the split separately."""
        return WordEncoder(
            lambda text: array("I", [i for piece in pieces(text) for i in self.encode_piece(piece.encode())]).tobytes(),
            WORD_BYTES,
        )


@lru_cache(1)
def shared_pairs(ranks: bytes) -> BytePairs:
    """The vocabulary of this process; which tokens go together stays known from one task to the next."""
    return BytePairs(read_ranks(ranks))


def portions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The same texts, at most ``TEXTS`` at a time."""
    for texts in batches:
        for start in range(0, len(texts), TEXTS):
            yield texts.slice(start, TEXTS)


def encoded(texts: pa.Array, encoder: WordEncoder) -> pa.ListArray:
    """The ids of each text; a NULL text has none."""
    ids = [encoder.ids(t.as_py() or "") for t in texts]
    ends = np.cumsum([0] + [len(i) // 4 for i in ids], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))


def decoded(ids: pa.ListArray, tokens: dict[int, bytes]) -> pa.Array:
    """The bytes that each list of ids stands for; NULL for NULL."""
    return pa.array([b"".join(map(tokens.get, r.values.to_numpy().tolist())) if r.is_valid else None for r in ids], pa.binary())


def encode(text: Column, ranks: bytes) -> Column:
    """The ids of each whole text under a rank file's content; a NULL text has none."""

    @F.arrow_udf("array<int>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = shared_pairs(ranks).encoder()  # the words it meets are forgotten with the task
        for texts in portions(batches):
            yield encoded(texts, encoder)

    return run.asNondeterministic()(text)


def decode(ids: Column, ranks: bytes) -> Column:
    """The bytes that each array of ids stands for; NULL for NULL."""

    @F.arrow_udf("binary")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = {rank: token for token, rank in read_ranks(ranks).items()}
        for rows in batches:
            yield decoded(rows, tokens)

    return run.asNondeterministic()(ids)


def encode_and_decode(text: Column, ranks: bytes) -> Column:
    """``ids`` of each whole text and the bytes ``decoded`` from them, in one Python step and so in one worker."""

    @F.arrow_udf("ids array<int>, decoded binary")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs = shared_pairs(ranks)
        encoder = pairs.encoder()
        for texts in portions(batches):
            ids = encoded(texts, encoder)
            yield pa.StructArray.from_arrays([ids, decoded(ids, pairs.tokens)], ["ids", "decoded"])

    return run.asNondeterministic()(text)


def encoded_documents(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Digests of each document's ids and of the bytes that they decode to."""
    both = docs.select("doc_id", encode_and_decode(F.col("text"), ranks).alias("both")).select("doc_id", "both.*")
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_byte_pairs(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document with the multilingual byte-level vocabulary, and decode it again."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        ranks = f.read()
    return encoded_documents(read_table(spark, root, "documents"), ranks)
