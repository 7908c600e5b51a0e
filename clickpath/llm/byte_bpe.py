"""Byte-level BPE encoding and decoding of text columns.

A text is cut by the tokenizer's split pattern, and the bytes of each match
are merged pair by pair, always the leftmost pair of the lowest rank.  A
segment tree over the byte positions holds that minimum, so a merge costs a
few updates of logarithmic length, and a match of any length takes
``n log n`` steps.  Matches of up to 16 bytes need only one node of the tree, and many of
them are merged at once, as the rows of an array.  Ids of frequent matches are
remembered in each Python worker, in a table of bounded size.

Null text encodes to no ids, and a null list of ids decodes to no bytes.  An
id that the vocabulary lacks makes the whole decoded value null.
"""

from __future__ import annotations

import base64
import functools
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from clickpath.llm.remembered import Remembered

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_REMEMBERED = 120_000
#: Children of a node of the segment tree, and the value of a pair that can't merge.
_FAN, _NONE = 16, 1 << 62
_NO_RANK = np.iinfo(np.int32).max
_CHARACTERS_AT_ONCE = 1 << 19


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one match of the split pattern."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    bits = n.bit_length()
    mask = (1 << bits) - 1
    rank_of = ranks.get
    # A leaf holds the rank of the pair that starts at its byte, then the byte's
    # position, so the smallest value is the leftmost pair of the lowest rank.
    leaves = [_NONE if (rank := rank_of(piece[i : i + 2])) is None else rank << bits | i for i in range(n)]
    leaves[-1] = _NONE
    levels = [leaves]  # a piece of up to _FAN bytes is a single node
    while len(levels[-1]) > _FAN:
        below = levels[-1]
        levels.append([min(below[k : k + _FAN]) for k in range(0, len(below), _FAN)])
    top, inner = levels[-1], list(zip(levels, levels[1:], strict=False))
    end = list(range(1, n + 1))
    before = list(range(-1, n))
    while (low := min(top)) != _NONE:
        i = low & mask
        right = end[i]
        stop = end[i] = end[right]
        leaves[right] = leaves[i] = _NONE
        if stop < n:
            before[stop] = i
            if (rank := rank_of(piece[i : end[stop]])) is not None:
                leaves[i] = rank << bits | i
        left = before[i]
        if left >= 0:
            rank = rank_of(piece[left:stop])
            leaves[left] = _NONE if rank is None else rank << bits | left
        if inner:
            for k in (right, i, max(left, 0)):
                for lower, upper in inner:
                    k //= _FAN
                    upper[k] = min(lower[k * _FAN : (k + 1) * _FAN])
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : end[i]]])
        i = end[i]
    return ids


class ShortMerges:
    """Merges many matches of up to ``_FAN`` bytes at once."""

    def __init__(self, ranks: dict[bytes, int]):
        self.none = max(ranks.values()) + 1  # stands where no token starts
        pairs = {
            ranks[token[:cut]] * (self.none + 1) + ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        self.pairs = np.array([*sorted(pairs), np.iinfo(np.int64).max])
        self.ranks = np.array([*map(pairs.__getitem__, self.pairs[:-1].tolist()), _NO_RANK], np.int32)
        self.bytes = np.array([ranks[bytes([byte])] for byte in range(256)])
        self.byte_pairs = self.rank(np.repeat(self.bytes, 256), np.tile(self.bytes, 256))

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs of tokens, ``_NO_RANK`` for those that can't merge."""
        pairs = left * (self.none + 1) + right
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.ranks[at], _NO_RANK)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece, as packed 32-bit integers."""
        data = np.frombuffer(b"".join([piece.ljust(_FAN, b"\0") for piece in pieces]), np.uint8).reshape(-1, _FAN)
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))[:, None]
        place = np.arange(_FAN + 1)
        # The last column stands for the places before the first token and after the last.
        ids = np.full((len(pieces), _FAN + 1), self.none)
        ids[:, :-1] = np.where(place[:-1] < lengths, self.bytes[data], self.none)
        leaves = np.full(ids.shape, _NO_RANK, np.int32)
        neighbours = self.byte_pairs[data[:, :-1].astype(np.int64) << 8 | data[:, 1:]]
        leaves[:, : _FAN - 1] = np.where(place[1:-1] < lengths, neighbours, _NO_RANK)
        end = np.tile(place + 1, (len(pieces), 1))
        before = np.tile(np.roll(place, 1), (len(pieces), 1))
        rows = np.arange(len(pieces))
        while len(rows):
            at = leaves[rows].argmin(axis=1)  # the leftmost of the lowest rank
            merged = leaves[rows, at]
            going = merged != _NO_RANK
            rows, at, merged = rows[going], at[going], merged[going].astype(np.int64)
            right = end[rows, at]
            stop = end[rows, right]
            left = before[rows, at]
            ids[rows, at], ids[rows, right] = merged, self.none
            end[rows, at], before[rows, stop] = stop, at
            leaves[rows, right] = _NO_RANK
            leaves[rows, at] = self.rank(merged, ids[rows, stop])
            leaves[rows, left] = self.rank(ids[rows, left], merged)
        held = ids != self.none
        packed = ids[held].astype(np.int32).tobytes()
        ends = (4 * np.cumsum(held.sum(axis=1))).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends, strict=False)]


@functools.cache
def _matches(path: str) -> tuple[Remembered, ShortMerges]:
    """Ids of the matches of the split pattern, as packed 32-bit integers, and what merges short ones."""
    ranks = read_ranks(path)
    return Remembered(lambda match: array("i", merge_bytes(match.encode(), ranks)).tobytes(), _REMEMBERED), ShortMerges(ranks)


def _parts(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in lists of about ``_CHARACTERS_AT_ONCE`` characters; null is an empty text."""
    part, held = [], 0
    for text in texts:
        part.append(text.as_py() or "")
        held += len(part[-1])
        if held >= _CHARACTERS_AT_ONCE:
            yield part
            part, held = [], 0
    yield part


@functools.cache
def _tokens(path: str) -> pa.Array:
    ranks = read_ranks(path)
    tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return pa.array(tokens, pa.binary())


def rank_file(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    """Path of a rank file in ``folder``, by default in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_texts(texts: pa.Array, path: str) -> pa.Array:
    """Lists of ids, one for each text."""
    known, short = _matches(path)
    packed: list[bytes] = []
    for part in _parts(texts):
        matches = list(map(regex.compile(SPLIT_PATTERN).findall, part))
        new = {match: data for match in known.unseen(set().union(*matches)) if len(data := match.encode()) <= _FAN}
        known.keep(dict(zip(new, short.merge(list(new.values())), strict=True)))
        packed += [b"".join(map(known.__getitem__, found)) for found in matches]
    ends = np.cumsum([0] + [len(ids) // 4 for ids in packed], dtype=np.int64)
    flat = np.frombuffer(b"".join(packed), np.int32)
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(flat))


def decode_ids(ids: pa.Array, path: str) -> pa.Array:
    """The bytes that each list of ids stands for."""
    tokens = _tokens(path)
    ids = pc.fill_null(ids, pa.scalar([], ids.type))
    flat = ids.flatten()
    known = pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(tokens)))
    flat = pc.take(tokens, pc.if_else(known, flat, None))
    lengths = np.asarray(pc.list_value_length(ids))
    ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), flat), b"")


def encode(text: Column, path: str) -> Column:
    """Token ids of a string column, as ``array<int>``; ``path`` is a rank file that every machine has."""

    @F.arrow_udf("array<int>")
    def byte_bpe_encode(texts: pa.Array) -> pa.Array:
        return encode_texts(texts, path)

    return byte_bpe_encode(text)


def decode(ids: Column, path: str) -> Column:
    """The bytes behind a column of token ids, as ``binary``."""

    @F.arrow_udf("binary")
    def byte_bpe_decode(batch: pa.Array) -> pa.Array:
        return decode_ids(batch, path)

    return byte_bpe_decode(ids)


def round_trip(text: Column, path: str) -> Column:
    """A struct with the token ``ids`` of a string column and the bytes ``decoded`` from them."""

    @F.arrow_udf("struct<ids: array<int>, decoded: binary>")
    def byte_bpe_round_trip(texts: pa.Array) -> pa.Array:
        ids = encode_texts(texts, path)
        return pa.StructArray.from_arrays([ids, decode_ids(ids, path)], ["ids", "decoded"])

    return byte_bpe_round_trip(text)
