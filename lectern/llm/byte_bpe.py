"""Byte-level BPE encoding and decoding of text columns.

A piece of text (one match of the split pattern) is turned to bytes, mapped to Latin-1 so that one
character is one byte, and an Aho-Corasick automaton over the vocabulary finds the longest token
that starts at each position. The encoder takes the longest token that may follow the one before
it, falls back to shorter prefixes, and steps back when none fits; positions that led nowhere are
marked, so the work stays linear in the piece. Whether two tokens may stand next to each other is
remembered: they may if merging their joined bytes by rank gives exactly these two tokens again.
The result equals applying the merges one by one in order of rank.
"""

from __future__ import annotations

import base64
import os
import re
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.inputs import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"

# The pattern by which text is split before merging. White space means the Unicode property, which
# leaves out the four separators U+001C to U+001F.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                 r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

#: White space that is more than one space between two words.
WIDE_SPACE = re.compile(r"\s\s|^\s|\s$")

#: Words remembered by a worker before it starts afresh. Only speed depends on it.
CACHED_WORDS = 1_000_000


def read_ranks(path: str) -> list[bytes]:
    """Token bytes by rank, from lines of base64 bytes and rank. The file is a few MB at most."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class TextEncoder(dict):
    """Token ids of texts. As a dictionary, it remembers the ids of words as packed 32-bit integers."""

    def __init__(self, tokens: list[bytes]):
        super().__init__()
        self.tokens = tokens
        self.ranks = {token: rank for rank, token in enumerate(tokens)}
        self.widest = max(map(len, tokens))
        self.trie = ahocorasick.Automaton()
        for rank, token in enumerate(tokens):
            self.trie.add_word(token.decode("latin-1"), rank)
        self.trie.make_automaton()
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.shorter: dict[bytes, int] = {}
        self.fits: dict[tuple[int, int], bool] = {}
        self.pieces = regex.compile(SPLIT_PATTERN).findall

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text. No piece reaches from a word into a space behind it, so where words
        stand one space apart, each word with the space before it is split and encoded by itself."""
        if WIDE_SPACE.search(text):
            return np.frombuffer(self.__missing__(text), np.int32)
        first, *words = text.split(" ")
        return np.frombuffer(b"".join([self[first], *[self[" " + word] for word in words]]), np.int32)

    def __missing__(self, text: str) -> bytes:
        if text[1:].isalpha() and (text[0] == " " or text[0].isalpha()):  # a word is one piece
            packed = self.pack(text)
        else:
            known = self.get
            packed = b"".join([known(piece) or self.pack(piece) for piece in self.pieces(text)])
        if len(text) <= 64:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[text] = packed
        return packed

    def pack(self, piece: str) -> bytes:
        data = piece.encode()
        rank = self.ranks.get(data)
        return array("i", self.search(data) if rank is None else (rank,)).tobytes()

    def search(self, data: bytes) -> list[int]:
        tokens, ranks, fits, widest = self.tokens, self.ranks, self.fits, self.widest
        reach, characters, size = self.trie.longest_prefix, data.decode("latin-1"), len(data)
        dead: set[int] = set()
        taken: list[int] = []
        at, last, token = 0, -1, None
        while at < size:
            if token is None:  # the longest token that goes on from here
                ahead = data[at:at + reach(characters[at:at + widest])]
                token = ranks.get(ahead)
                if token is None:
                    token = self.prefix_of(ahead)
            while token >= 0:
                end = at + len(tokens[token])
                if end not in dead:
                    fit = last < 0 or fits.get((last, token))
                    if fit is None:
                        fit = fits[last, token] = self.stays_apart(last, token)
                    if fit:
                        break
                token = self.prefix_of(tokens[token])
            if token >= 0:
                taken.append(token)
                at, last, token = end, token, None
            else:  # nothing fits here: try a shorter token before this place
                dead.add(at)
                token = self.prefix_of(tokens[taken.pop()])
                at -= len(tokens[last])
                last = taken[-1] if taken else -1
        return taken

    def prefix_of(self, data: bytes) -> int:
        """The longest token that is a proper prefix of ``data``, or -1."""
        found = self.shorter.get(data)
        if found is None:
            found = self.shorter[data] = next(
                (self.ranks[data[:n]] for n in range(len(data) - 1, 0, -1) if data[:n] in self.ranks), -1)
        return found

    def stays_apart(self, left: int, right: int) -> bool:
        """Undo the merges next to the border, latest first, and look for a merge across it that
        would have come before. Merges of one rank run from left to right."""
        before = len(self.tokens)
        while True:
            across = self.ranks.get(self.tokens[left] + self.tokens[right])
            if across is not None and across < before:
                return False
            a, b = self.parts(left), self.parts(right)
            if a is None and b is None:
                return True
            if b is None or (a is not None and left > right):
                before, left = left, a[1]
            else:
                before, right = right + 1, b[0]

    def parts(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge gives ``token``; none for a single byte."""
        if token not in self.halves:
            data = self.tokens[token]
            parts = [data[i:i + 1] for i in range(len(data))]
            while len(parts) > 2:
                ranks = [self.ranks.get(a + b, token) for a, b in zip(parts, parts[1:])]
                i = ranks.index(min(ranks))
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            self.halves[token] = (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None
        return self.halves[token]


def _text_encoder(shared) -> TextEncoder:
    """The encoder of a broadcast vocabulary; a worker keeps it, with what it remembers, between tasks."""
    if not hasattr(shared, "text_encoder"):
        shared.text_encoder = TextEncoder(shared.value)
    return shared.text_encoder


def encoder(spark: SparkSession, tokens: list[bytes]):
    """A function from a text column to its token ids, ``array<int>``; a null text has none."""
    shared = spark.sparkContext.broadcast(tokens)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = _text_encoder(shared)
        ids = [encoder.encode(text) for text in texts.fill_null("").to_pylist()]
        bounds = np.append(0, np.cumsum([len(x) for x in ids], dtype=np.int64))
        flat = np.concatenate(ids) if ids else np.empty(0, np.int32)
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat, pa.int32()))

    return encode


def decoder(spark: SparkSession, tokens: list[bytes]):
    """A function from a column of token ids to the bytes they stand for."""
    shared = spark.sparkContext.broadcast(tokens)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        ids = pa.concat_arrays([ids])
        bounds = np.append(0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))
        pieces = pa.array(shared.value, pa.binary()).take(ids.flatten())
        ends = np.frombuffer(pieces.buffers()[1], np.int32)[:len(pieces) + 1] if len(pieces) else np.zeros(1, np.int32)
        cuts = pa.py_buffer(np.ascontiguousarray(ends[bounds.astype(np.int64)], np.int32))
        return pa.Array.from_buffers(pa.binary(), len(ids), [None, cuts, pieces.buffers()[2] or pa.py_buffer(b"")])

    return decode


def encode_texts(docs: DataFrame, rank_path: str, text: Column | None = None) -> DataFrame:
    """``(doc_id, token_ids)`` of every row; a null or empty text has no tokens."""
    encode = encoder(docs.sparkSession, read_ranks(rank_path))
    return docs.select("doc_id", encode(F.col("text") if text is None else text).alias("token_ids"))


def token_digests(docs: DataFrame, rank_path: str) -> DataFrame:
    """Digests of the token ids and of the text decoded from them, for every document.

    ``ids_sha256`` is taken over the decimal ids joined by one space, ``decoded_sha256`` over the
    decoded bytes; equal to the digest of the text's UTF-8 bytes if the round trip is exact.
    """
    decode = decoder(docs.sparkSession, read_ranks(rank_path))
    return encode_texts(docs, rank_path).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decode("token_ids"), 256).alias("decoded_sha256"))


def run_token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_digests(read_table(spark, data_dir, "documents"), os.path.join(folder, RANK_FILE))
