"""Byte-level BPE encoding and decoding in linear time.

Merging pairs in rank order is what defines a BPE encoding, but it need not be how one is
found.  A token sequence is the encoding exactly when every adjacent pair of tokens is
*compatible*: merging the two tokens' bytes on their own would give back those two tokens.
So the encoder takes the longest vocabulary entry at each position (found by an
Aho-Corasick automaton), steps to a shorter prefix while the
entry is incompatible with the token before it, and steps back when none is left.  Each
position is given up at most once, which bounds the work by the length of the text.
"""

from __future__ import annotations

import base64
import re
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache
from sys import getsizeof

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# The split pattern never joins characters across these units, so a unit is encoded once
# and remembered.  Python's \s has four control characters more than Unicode's.
UNITS = re.compile(r" ?\S+|\s+(?!\S)|\s")
EXTRA_SPACES = re.compile("[\x1c-\x1f]")
# Bytes of the units and ids that one Python worker remembers.  Common units come early, so the
# first are kept.
MEMO_BYTES = 12 << 20
MEMO_PAIRS = 1 << 17


class Memo(dict[str, bytes]):
    """Encoded units; one that is missing is encoded when asked for."""

    def __init__(self, encode: Callable[[str], bytes]) -> None:
        super().__init__()
        self.encode = encode
        self.room = MEMO_BYTES

    def __missing__(self, unit: str) -> bytes:
        ids = self.encode(unit)
        if self.room > 0 and (size := getsizeof(unit) + getsizeof(ids)) <= self.room:
            self.room -= size
            self[unit] = ids
        return ids


class BytePairEncoder:
    """Encoder for one vocabulary, given as token bytes and their merge ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        # Latin-1 maps each byte to one character, which the automaton can search.
        self.ids = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(pattern)
        self.automaton = ahocorasick.Automaton()
        for text, rank in self.ids.items():
            self.automaton.add_word(text, (len(text), rank))
        self.automaton.make_automaton()
        self.fit = lru_cache(maxsize=MEMO_PAIRS)(self._fit)
        self.shorter: dict[int, int | None] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        self.merges: dict[tuple[int, int], int] = {}
        for text, rank in sorted(self.ids.items(), key=lambda item: item[1]):
            self._learn(text, rank)
        self.widest = max(map(len, ranks), default=0)
        self.memo = Memo(self._encode_unit)
        self.sizes = {rank: len(token) for token, rank in ranks.items()}

    def _learn(self, text: str, rank: int) -> None:
        """Find the merge that makes ``text``, given every merge of a lower rank."""
        prefixes = [self.ids[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.ids]
        self.shorter[rank] = prefixes[0] if prefixes else None
        for left in prefixes:
            right = self.ids.get(text[len(self.bytes_of[left]):])
            if (right is not None and max(left, right) < rank
                    and self._compatible(left, right)):
                self.halves[rank] = (left, right)
                self.merges[left, right] = rank
                return

    def _compatible(self, left: int, right: int) -> bool:
        """Whether BPE over the two tokens' bytes would leave them as these two tokens.

        The merges that made both tokens are undone, latest first.  If the tokens then
        facing each other had a merge of their own of an earlier rank than the one just
        undone, BPE would have joined them instead.
        """
        undone = len(self.ids) + 1
        while True:
            joined = self.merges.get((left, right))
            if joined is not None and joined < undone:
                return False
            left_halves, right_halves = self.halves.get(left), self.halves.get(right)
            if left_halves is None and right_halves is None:
                return True
            # Of equal ranks the left one was merged first, so the right is undone first.
            if right_halves is None or (left_halves is not None and left > right):
                undone, left = left, left_halves[1]
            else:
                undone, right = right + 1, right_halves[0]

    def _fit(self, left: int, token: int) -> int | None:
        """``token`` or its longest prefix in the vocabulary that is compatible with ``left``."""
        longest: int | None = token
        while longest is not None and not self._compatible(left, longest):
            longest = self.shorter[longest]
        return longest

    def encode_piece(self, piece: str) -> list[int]:
        """Token ids of one piece of the split, given as Latin-1 characters."""
        whole = self.ids.get(piece)
        if whole is not None:
            return [whole]
        # Longest matches from left to right are the answer up to the first pair that fails.
        tokens = [rank for _, (_, rank) in self.automaton.iter_long(piece)]
        fit, sizes, shorter = self.fit, self.sizes, self.shorter
        good = 1
        while good < len(tokens) and fit(tokens[good - 1], tokens[good]) == tokens[good]:
            good += 1
        if good == len(tokens):
            return tokens
        token: int | None = tokens[good]
        del tokens[good:]
        at = sum([sizes[t] for t in tokens])
        closed: set[int] = set()
        while True:
            if tokens and token is not None:
                token = fit(tokens[-1], token)
            if token is None:
                closed.add(at)
                token = tokens.pop()
                at -= sizes[token]
                token = shorter[token]
            elif at + sizes[token] in closed:
                token = shorter[token]
            else:
                tokens.append(token)
                at += sizes[token]
                if at == len(piece):
                    return tokens
                token = next(self.automaton.iter_long(piece[at:at + self.widest]))[1][1]

    def _encode_unit(self, unit: str) -> bytes:
        ids = [i for piece in self.split.findall(unit)
               for i in self.encode_piece(piece.encode().decode("latin-1"))]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text as little-endian unsigned 32-bit integers."""
        if EXTRA_SPACES.search(text):
            return self._encode_unit(text)
        return b"".join(map(self.memo.__getitem__, UNITS.findall(text)))


def read_ranks(rank_file: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of lines ``<base64 token> <rank>``."""
    with open(rank_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def load_encoder(rank_file: str) -> BytePairEncoder:
    """Encoder for a rank file, built once per worker."""
    return BytePairEncoder(read_ranks(rank_file))


@lru_cache(maxsize=2)
def load_tokens(rank_file: str) -> dict[int, bytes]:
    """The bytes of each token of a rank file, which is all that decoding needs."""
    return {rank: token for token, rank in read_ranks(rank_file).items()}


def decode_ids(ids: bytes, tokens: dict[int, bytes]) -> bytes:
    """The bytes that packed token ids stand for."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def encode_text(text: Column, rank_file: str) -> Column:
    """Token ids of each text as packed little-endian unsigned 32-bit integers.

    NULL and empty texts have no tokens; strings that spell special tokens are ordinary
    text.  ``rank_file`` must be readable under the same path on every executor.
    """
    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = load_encoder(rank_file)
        for batch in batches:
            yield pa.array((encoder.encode(t.as_py()) for t in batch), pa.binary())

    return encode(F.coalesce(text, F.lit("")))


def decode_tokens(ids: Column, rank_file: str) -> Column:
    """The bytes that packed token ids stand for; NULL counts as no tokens."""
    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = load_tokens(rank_file)
        for batch in batches:
            yield pa.array((decode_ids(i.as_py(), tokens) for i in batch), pa.binary())

    return decode(F.coalesce(ids, F.lit(b"")))
