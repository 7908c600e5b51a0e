"""SimHash fingerprints of texts and the classes of texts whose fingerprints are close.

A fingerprint has 64 bits, so two that differ in at most ``max_bits`` = 2 of
them agree on two of their four quarters.  For each choice of two quarters the
fingerprints form a binary trie with those quarters first, and close pairs lie
below the same node at depth 32.  Those subtrees are spread over the cluster.
In each of them a self-join walks down pairs of nodes together, adds up the
bits in which they differ, and leaves a pair as soon as there are too many.
A subtree with very many fingerprints is first cut again by two of the four
parts of its remaining bits, which leaves at most 65,536 in one place.

Links are passed on as stars, one link for each fingerprint of a class, so no
list of all pairs is ever written; the stars of all subtrees are then joined
to classes by repeated exchange of the smallest member.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.functions.lineage import cut_lineage

SEED = 42
MAX_BITS = 2
#: Subtrees with more fingerprints are cut again.
_LARGE = 20_000
_SHINGLES_AT_ONCE = 100_000
_PAIRS_AT_ONCE = 500_000


def text_fingerprint(text: str, words_each: int) -> int:
    """Majority of the bits of all shingle hashes; zero for a text without words."""
    words = text.encode().lower().split()  # bytes: only A-Z change, only ASCII white space parts
    if not words:
        return 0
    words_each = min(words_each, len(words))
    line = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - words_each + 1].tolist()
    ends = ends[words_each - 1 :].tolist()
    ones = np.zeros(64, np.int64)
    for k in range(0, len(starts), _SHINGLES_AT_ONCE):
        part = slice(k, k + _SHINGLES_AT_ONCE)
        hashes = [xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts[part], ends[part], strict=True)]
        octets = np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def fingerprint(text: Column, words_each: int = 3) -> Column:
    """SimHash of a string column over shingles of ``words_each`` words, as ``bigint`` with the same 64 bits.

    A text with fewer words is one shingle; null text and text without words give zero.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        values = np.array([text_fingerprint(text.as_py() or "", words_each) for text in texts], np.uint64)
        return pa.array(values.view(np.int64))

    return simhash(text)


def close_pairs(codes: np.ndarray, depth: int, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of pairs of sorted distinct codes that share the first ``depth`` bits and differ in at most ``max_bits``.

    A trie node is a range of ``codes``.  Pairs of nodes go down one bit at a
    time; a node is also paired with itself.
    """
    bits = [np.concatenate([[0], np.cumsum(codes >> np.uint64(63 - level) & np.uint64(1), dtype=np.int64)]) for level in range(depth, 64)]
    tops = codes >> np.uint64(64 - depth)
    edges = np.concatenate([[0], np.flatnonzero(np.diff(tops)) + 1, [len(codes)]])
    first = np.stack([edges[:-1], edges[1:], edges[:-1], edges[1:], np.zeros(len(edges) - 1, np.int64)])
    waiting = [(0, first[:, first[1] - first[0] > 1])]
    while waiting:
        level, pairs = waiting.pop()
        if pairs.shape[1] > _PAIRS_AT_ONCE:
            waiting += [(level, half) for half in np.array_split(pairs, 2, axis=1)]
            continue
        if level == len(bits):
            if pairs.shape[1]:
                yield pairs[0], pairs[2]
            continue
        a, a_end, b, b_end, differ = pairs
        ones = bits[level]
        a_mid, b_mid = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
        across = a != b  # else the same node twice, whose mixed pair counts once
        below = np.concatenate(
            [
                np.stack([a, a_mid, b, b_mid, differ]),
                np.stack([a_mid, a_end, b_mid, b_end, differ]),
                np.stack([a, a_mid, b_mid, b_end, differ + 1]),
                np.stack([a_mid, a_end, b, b_mid, differ + 1])[:, across],
            ],
            axis=1,
        )
        a, a_end, b, b_end, differ = below
        alive = (a < a_end) & (b < b_end) & (differ <= max_bits) & ((a != b) | (a_end - a > 1))
        if alive.any():
            waiting.append((level + 1, below[:, alive]))


def stars(codes: np.ndarray, depth: int, max_bits: int) -> np.ndarray:
    """For each code the position of the first code of its class within this part of the trie."""
    roots = np.arange(len(codes))
    for a, b in close_pairs(codes, depth, max_bits):
        while True:
            a_root, b_root = roots[a], roots[b]
            apart = a_root != b_root
            if not apart.any():
                break
            np.minimum.at(roots, np.maximum(a_root, b_root)[apart], np.minimum(a_root, b_root)[apart])
            while (roots[roots] != roots).any():
                roots = roots[roots]
    return roots


def _quarters_first(code: Column, chosen: tuple[int, int], bits: int) -> Column:
    """The lowest ``4 * bits`` bits of a code with two of their four parts moved to the front; higher bits stay."""
    order = [*chosen, *(part for part in range(4) if part not in chosen)]
    mask = (1 << bits) - 1
    parts = [F.shiftleft(F.shiftrightunsigned(code, bits * (3 - part)).bitwiseAND(F.lit(mask).cast("long")), bits * (3 - at)) for at, part in enumerate(order)]
    if bits < 16:
        parts.append(F.shiftleft(F.shiftrightunsigned(code, 4 * bits), 4 * bits))
    out = parts[0]
    for part in parts[1:]:
        out = out.bitwiseOR(part)
    return out


def _orders(nodes: DataFrame, code: str, bits: int) -> DataFrame:
    """Six rows for each row: its code with every choice of two quarters first."""
    choices = F.array(*[F.struct(F.lit(k).alias("way"), _quarters_first(F.col(code), chosen, bits).alias("code")) for k, chosen in enumerate(combinations(range(4), 2))])
    return nodes.select(*[name for name in nodes.columns if name != code], F.explode(choices).alias("o")).select("*", "o.*").drop("o")


def _star_links(codes: DataFrame, depth: int, max_bits: int) -> DataFrame:
    """Links ``(src, dst)`` from the stars of all subtrees; ``codes`` has ``way``, ``top``, ``code`` and ``node``."""

    def links(codes: np.ndarray, nodes: np.ndarray) -> pd.DataFrame:
        roots = stars(codes, depth, max_bits)
        linked = roots != np.arange(len(codes))
        return pd.DataFrame({"src": nodes[linked], "dst": nodes[roots[linked]]})

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Rows come sorted by way and code; the last subtree of a batch may go on in the next.
        held: list[pd.DataFrame] = []
        for batch in batches:
            while len(batch):
                way = batch["way"].iloc[0]
                own = batch[batch["way"] == way]
                batch = batch[len(own) :]
                if held and (held[-1]["way"].iloc[0] != way or held[-1]["top"].iloc[-1] != own["top"].iloc[0]):
                    yield flush(held)
                    held = []
                last = (own["top"] != own["top"].iloc[-1]).to_numpy()
                done = int(last.sum())
                if done:
                    yield flush([*held, own[:done]])
                    held = []
                held.append(own[done:])
        if held:
            yield flush(held)

    def flush(parts: list[pd.DataFrame]) -> pd.DataFrame:
        rows = pd.concat(parts)
        codes = rows["code"].to_numpy().view(np.uint64)
        order = np.argsort(codes)
        return links(codes[order], rows["node"].to_numpy()[order])

    dealt = codes.repartition("way", "top").sortWithinPartitions("way", "top")
    return dealt.select("way", "top", "code", "node").mapInPandas(join, "src long, dst long")


def fingerprint_links(nodes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links between close fingerprints; ``nodes`` has distinct ``fingerprint`` values and a ``node`` for each."""
    if not 0 <= max_bits <= 2:
        raise ValueError("the quarters of a fingerprint find pairs that differ in up to 2 bits")
    codes = _orders(nodes.select("node", F.col("fingerprint").alias("code")), "code", 16)
    codes = codes.withColumn("top", F.shiftrightunsigned("code", 32))
    shared = codes.groupBy("way", "top").count().where("count > 1")
    codes = cut_lineage(codes.join(shared, ["way", "top"]))
    small = _star_links(codes.where(F.col("count") <= _LARGE), 32, max_bits)
    cut = _orders(codes.where(F.col("count") > _LARGE).select("node", "code", F.col("way").alias("first")), "code", 8)
    cut = cut.select("node", "code", (10 * F.col("first") + F.col("way")).alias("way"), F.shiftrightunsigned("code", 16).alias("top"))
    return small.unionByName(_star_links(cut, 48, max_bits)).distinct()


def classes(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node: ``node, component``.

    Each round gives the neighbours of a node its smallest neighbour, first
    the larger ones, then the others, until nothing changes.
    """

    def round_(edges: DataFrame, larger: bool) -> DataFrame:
        if larger:
            edges = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        least = edges.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("least"))
        moved = edges.join(least, "src").where(F.col("dst") > F.col("src") if larger else F.col("dst") != F.col("least"))
        out = moved.select(F.col("dst").alias("src"), F.col("least").alias("dst"))
        if not larger:
            out = out.unionByName(least.select("src", F.col("least").alias("dst")))
        return out.where("src != dst").distinct()

    edges = cut_lineage(links.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).where("src != dst").distinct())
    known = None
    while True:
        edges = cut_lineage(round_(round_(edges, True), False))
        # The edges are stars when no node is both a centre and a leaf, and no leaf has two centres.
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == known:
            return edges.select(F.col("src").alias("node"), F.col("dst").alias("component"))
        known = state


def near_duplicates(docs: DataFrame, *, key: str = "doc_id", text: str = "text", words_each: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """``key, fingerprint, component_id`` for each row of ``docs``.

    ``component_id`` is the smallest key that can be reached over pairs of
    fingerprints differing in at most ``max_bits`` bits.  Keys are integers;
    rows with a null key get a fingerprint and their class as well.  Repeated
    keys keep all their rows.
    """
    prints = cut_lineage(docs.select(F.col(key).cast("long").alias("key"), fingerprint(F.col(text), words_each).alias("fingerprint")))
    nodes = cut_lineage(prints.groupBy("fingerprint").agg(F.min("key").alias("least")))
    # The nodes are the fingerprints themselves, as a key may be null or occur twice.
    found = classes(fingerprint_links(nodes.select("fingerprint", F.col("fingerprint").alias("node")), max_bits))
    named = nodes.join(found, nodes["fingerprint"] == found["node"], "left").withColumn("component", F.coalesce("component", "fingerprint"))
    named = named.select("fingerprint", "least", "component")
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    labels = named.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")
