"""Tokens of two tokenizers aligned by the bytes they stand for.

Both tokenizers cut the same bytes.  Where a token of each ends at the same byte,
a group ends; most groups are one token against one.  Many texts are aligned at once, joined
as if they were one, since the end of a text is an end for both tokenizers.  The ends of each
are marked in an array with a place for every byte, which tells at once whether
the other tokenizer has the same end.

Two tokens whose bytes overlap are linked: there is one link from each end, of either
tokenizer, to the next.  How often two ids are linked in a
whole corpus tells how well they correspond (:func:`with_link_counts`).
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpath.functions.lineage import cut_lineage, write_once

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Pairs of ids that are sent to every executor; more are joined by a shuffle.
PAIRS_BROADCAST = 1_000_000

_ALIGNED = "struct<n_a: long, n_b: long, n_groups: long, groups: string, links: array<struct<a: int, b: int, times: int>>>"
_LINK = pa.struct({"a": pa.int32(), "b": pa.int32(), "times": pa.int32()})
_BYTES_AT_ONCE = 1 << 19
#: What follows an id: more ids of its side, the other side, the next group, or nothing.
_MARKS = (",", "|", ";", "")


class Encoder(NamedTuple):
    """A tokenizer: what gives the ids of a text, and the bytes of each id."""

    encode: Callable[[str], list[int]]
    tokens: pa.Array


class Tokens(NamedTuple):
    """Ids of texts joined to one array, the byte at which each token ends, and where the ids of each text start, with the last end."""

    ids: np.ndarray
    ends: np.ndarray
    cuts: np.ndarray


@functools.cache
def byte_level_encoder(path: str) -> Encoder:
    """The byte-level BPE of a file with base64 tokens and their ranks."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    known = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return Encoder(known.encode_ordinary, pa.array(tokens, pa.binary()))


@functools.cache
def piece_encoder(path: str) -> Encoder:
    """The tokenizer of a SentencePiece model, which puts a space before every text."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)

    def piece(i: int) -> bytes:
        name = model.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode()

    return Encoder(functools.partial(model.encode, num_threads=1), pa.array([*map(piece, range(len(model)))], pa.binary()))


@functools.cache
def _written(size: int) -> pa.Array:
    """The ids below ``size`` as text, each with every mark."""
    return pa.array([f"{i}{mark}" for i in range(size) for mark in _MARKS])


def _taken(values: pa.Array, at: np.ndarray) -> tuple[np.ndarray, pa.Buffer]:
    """Where each of the taken values starts and the last ends, and their bytes in one piece."""
    _, starts, data = values.take(pa.array(at)).buffers()
    return np.frombuffer(starts, np.int32, len(at) + 1) if len(at) else np.zeros(1, np.int32), data or pa.py_buffer(b"")


def _before(counts: np.ndarray | list[int]) -> np.ndarray:
    """The sum of the counts before each one, and of all."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def _parts(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in lists of about ``_BYTES_AT_ONCE`` bytes; null is an empty text."""
    through = np.cumsum(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64)
    _, starts = np.unique(through // _BYTES_AT_ONCE, return_index=True)
    for start, stop in zip([0, *starts[1:]], [*starts[1:], len(texts)], strict=True):
        yield [text or "" for text in texts[start:stop].to_pylist()]


def tokens(texts: list[str], one: Encoder, other: Encoder) -> tuple[Tokens, Tokens]:
    """Tokens of the texts by both encoders; a text has none if either doesn't keep its bytes.

    The first encoder reads each text after a space, the second adds one itself.
    """
    spaced = [" " + text for text in texts]
    kept = np.array([*map(bool, texts)], bool)
    sides = []
    for encoder, given in ((one, spaced), (other, texts)):
        found = [*map(encoder.encode, given)]
        counts = np.array([*map(len, found)], np.int64)
        ids = np.fromiter(chain.from_iterable(found), np.int32, counts.sum())
        starts, data = _taken(encoder.tokens, ids)
        cuts, data = starts[_before(counts)].tolist(), data.to_pybytes()
        kept &= [data[a:b] == text.encode() for a, b, text in zip(cuts, cuts[1:], spaced, strict=False)]
        sides.append((ids, np.diff(starts), counts))
    one_side, other_side = [
        Tokens(ids[held := np.repeat(kept, counts)], np.cumsum(sizes[held], dtype=np.int64), _before(counts * kept)) for ids, sizes, counts in sides
    ]
    return one_side, other_side


def align_texts(a: Tokens, b: Tokens) -> pa.StructArray:
    """A row for each text, as :func:`aligned` describes it."""
    texts = len(a.cuts) - 1
    size = 1 << int(max(a.ids.max(initial=0), b.ids.max(initial=0))).bit_length()
    at_a, at_b = np.zeros((2, a.ends.max(initial=0) + 1), bool)
    at_a[a.ends] = at_b[b.ends] = True
    last_a, last_b = at_b[a.ends], at_a[b.ends]  # of their group
    groups_a, groups_b = _before(last_a), _before(last_b)
    n_groups = np.diff(groups_a[a.cuts])

    # Of each group, the ids of the first side are written before those of the second.
    marked = np.empty(len(a.ids) + len(b.ids), np.int32)
    behind_a, behind_b = np.flatnonzero(last_a) + 1, np.concatenate([[0], np.flatnonzero(last_b) + 1])
    marked[np.arange(len(a.ids)) + behind_b[groups_a[:-1]]] = len(_MARKS) * a.ids + last_a
    marked[np.arange(len(b.ids)) + behind_a[groups_b[:-1]]] = len(_MARKS) * b.ids + 2 * last_b
    cuts = a.cuts + b.cuts
    marked[cuts[cuts > 0] - 1] |= 3  # nothing follows the last id of a text
    starts, written = _taken(_written(size), marked)
    groups = pa.StringArray.from_buffers(texts, pa.py_buffer(starts[cuts]), written)

    ends = np.flatnonzero(at_a | at_b)
    left, right = (side.ids[np.cumsum(at[ends]) - at[ends]] for side, at in ((a, at_a), (b, at_b)))
    text = np.repeat(np.arange(texts), np.diff(cuts) - n_groups)
    shape = (texts + 1, size, size)
    codes, times = np.unique(np.ravel_multi_index((text, left, right), shape), return_counts=True)
    text, *pairs = np.unravel_index(codes, shape)
    flat = pa.StructArray.from_arrays([pa.array(column.astype(np.int32)) for column in (*pairs, times)], fields=[*_LINK])
    links = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(texts + 1)).astype(np.int32)), flat)
    counts = [pa.array(n) for n in (np.diff(a.cuts), np.diff(b.cuts), n_groups)]
    return pa.StructArray.from_arrays([*counts, groups, links], ["n_a", "n_b", "n_groups", "groups", "links"])


def align(a: list[int], ends_a: list[int], b: list[int], ends_b: list[int]) -> tuple[list[str], list[int], list[int]]:
    """Groups of the ids of one text that end at the same byte, and the linked ids of each list.

    A group is written as ``a1,a2|b1``.
    """
    sides = [Tokens(np.array(ids, np.int32), np.array(ends, np.int64), np.array([0, len(ids)])) for ids, ends in ((a, ends_a), (b, ends_b))]
    found = align_texts(*sides)[0].as_py()
    left, right = [[link[side] for link in found["links"] for _ in range(link["times"])] for side in ("a", "b")]
    return found["groups"].split(";") if a else [], left, right


def aligned(text: Column, byte_level: str, pieces: str) -> Column:
    """The tokens of ``text`` by both tokenizers, aligned.

    ``byte_level`` is the path of a file of base64 tokens and ranks, ``pieces``
    that of a SentencePiece model; every machine has both.  The struct holds
    the numbers of tokens and groups, the ``groups`` as ``a1,a2|b1;a3|b2``, and
    each pair of linked ids with how many ``times`` it is linked.  Texts that
    are null or empty, or that a tokenizer alters, have no tokens.
    """

    @F.arrow_udf(_ALIGNED)
    def aligned_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoders = byte_level_encoder(byte_level), piece_encoder(pieces)
        for part in chain.from_iterable(map(_parts, batches)):
            yield align_texts(*tokens(part, *encoders))  # one at a time, as the rows are several times as long as the texts

    return aligned_tokens(text)


def with_link_counts(rows: DataFrame, links: str = "links") -> DataFrame:
    """How well linked ids correspond over all rows, summed up for each row.

    The count of a pair of ids is how many links of all rows hold it.  The
    column ``links`` gives way to ``n_links``, ``n_best`` (links whose count is
    the highest that their second id has with any other, ties included)
    and ``count_sum`` (the counts of all links).  The rows are written once to the
    checkpoint folder, as they are read twice.
    """
    others = F.struct(*[F.col(column) for column in rows.columns if column != links])
    rows = write_once(rows.select(F.monotonically_increasing_id().alias("id"), others.alias("row"), F.col(links).alias("links")), "links")
    pairs = rows.select("id", F.inline("links"))
    counts = pairs.groupBy("a", "b").agg(F.sum("times").alias("count"))
    highest = F.max("count").over(Window.partitionBy("b"))
    counts = cut_lineage(counts.withColumn("best", F.col("count") == highest))
    if counts.count() <= PAIRS_BROADCAST:
        counts = F.broadcast(counts)
    best = F.when(F.col("best"), F.col("times")).otherwise(0)
    sums = pairs.join(counts, ["a", "b"]).groupBy("id")
    sums = sums.agg(F.sum("times").alias("n_links"), F.sum(best).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    found = [F.coalesce(column, F.lit(0)).alias(column) for column in ("n_links", "n_best", "count_sum")]
    return rows.select("id", "row").join(sums, "id", "left").select("row.*", *found)
