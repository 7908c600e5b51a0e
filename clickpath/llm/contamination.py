"""Test questions and answers that occur in documents.

Texts are compared by their words, in lower case and without punctuation.
Each run of ``words_each`` consecutive words of a test item is a pattern, an
item with fewer words is one pattern as a whole, and one Aho-Corasick automaton
finds the patterns of all items in a single pass over a document.  Each word of
the items stands as one character in the automaton, so that a match ends at
a word's number, and words that no item has cost one look-up each.  Spans are
given in characters of the original text.

The items are a set of questions that somebody has written, a few megabytes as
a rule.  They go to the workers in blocks of ``WORDS_AT_ONCE`` words, each with
an automaton of its own, so no automaton grows beyond that however many items
there are; an item longer than a block is divided, with no pattern lost.

A null text has no words.  Items with the same id count as one, and an item with
a null id is reported as an empty string.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from itertools import repeat

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS_EACH = 10
#: Words of the items that one automaton holds; it has up to ``WORDS_EACH`` nodes for each.
WORDS_AT_ONCE = 200_000

#: ASCII without letters and digits separates words; A-Z become lower case.
_FOLDED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: The same words in a text as it stands.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_UNKNOWN = "\0"

_FOUND = "struct<n_words: long, hits: array<struct<first: int, last: int, start: int, end: int, item: string>>>"
_HIT = pa.struct({"first": pa.int32(), "last": pa.int32(), "start": pa.int32(), "end": pa.int32(), "item": pa.string()})
_ARROW_FOUND = pa.struct({"n_words": pa.int64(), "hits": pa.list_(_HIT)})

#: Ids and words of the items of one block.
Block = tuple[tuple[str, bytes], ...]


def words(text: str | None) -> list[bytes]:
    """The words of a text, as they are compared."""
    return (text or "").encode().translate(_FOLDED).split()


def blocks(items: Iterator[tuple[str | None, str | None]], words_each: int = WORDS_EACH) -> Iterator[Block]:
    """The items in blocks of at most ``WORDS_AT_ONCE`` words, or ``words_each`` if that is more."""
    block: list[tuple[str, bytes]] = []
    size = max(WORDS_AT_ONCE, words_each)
    held = 0
    for name, text in items:
        found = words(text)
        # Neighbouring parts share words_each - 1 words, so that no pattern is cut.
        for start in range(0, max(len(found) - words_each + 1, min(len(found), 1)), size - words_each + 1):
            part = found[start : start + size]
            if held + len(part) > size:
                yield tuple(block)
                block, held = [], 0
            block.append(("" if name is None else str(name), b" ".join(part)))
            held += len(part)
    if block:
        yield tuple(block)


class Patterns:
    """The automaton of one block."""

    def __init__(self, block: Block, words_each: int):
        self.codes: dict[bytes, str] = {}
        patterns: dict[str, set[str]] = {}
        for name, text in block:
            coded = "".join([self.codes.setdefault(word, chr(len(self.codes) + 1)) for word in text.split()])
            for start in range(max(len(coded) - words_each, 0) + 1):
                patterns.setdefault(coded[start : start + words_each], set()).add(name)
        self.automaton = ahocorasick.Automaton()
        for pattern, names in patterns.items():
            self.automaton.add_word(pattern, (len(pattern), sorted(names)))
        self.automaton.make_automaton()

    def hits(self, found: list[bytes]) -> Iterator[tuple[int, int, str]]:
        """First and last word and item id of every stretch of patterns of one item."""
        if not self.codes:
            return
        coded = "".join(map(self.codes.get, found, repeat(_UNKNOWN)))
        going: dict[str, tuple[int, int]] = {}
        for last, (length, names) in self.automaton.iter(coded):
            for name in names:
                first, before = going.get(name, (last - length + 1, last))
                if last - length > before:
                    yield first, before, name
                    first = last - length + 1
                going[name] = min(first, last - length + 1), last
        yield from ((first, last, name) for name, (first, last) in going.items())


@functools.lru_cache(maxsize=2)
def _patterns(block: Block, words_each: int) -> Patterns:
    return Patterns(block, words_each)


def _hits(text: Column, block: Block, words_each: int) -> Column:
    @F.arrow_udf(_FOUND)
    def item_hits(texts: pa.Array) -> pa.Array:
        patterns = _patterns(block, words_each)
        rows = []
        for value in texts:
            document = value.as_py()
            found = words(document)
            hits = sorted(patterns.hits(found))
            if hits:
                places = [match.span() for match in _WORD.finditer(document)]
                hits = [{"first": a, "last": b, "start": places[a][0], "end": places[b][1], "item": name} for a, b, name in hits]
            rows.append({"n_words": len(found), "hits": hits})
        return pa.array(rows, _ARROW_FOUND)

    return item_hits(text)


def item_hits(text: Column, items: DataFrame, *, name: str = "item_id", item_text: str = "text", words_each: int = WORDS_EACH) -> Column:
    """Where the items of ``items`` occur in ``text``.

    The struct holds ``n_words`` of the text and its ``hits``: the stretches of
    words that patterns of one item cover without a gap, with the numbers of
    their ``first`` and ``last`` word from 0, ``start`` and ``end`` in code points
    of the text, and the id of the ``item``.
    """
    rows = items.select(F.col(name).cast("string"), item_text).toLocalIterator()
    found = [_hits(text, block, words_each) for block in blocks(map(tuple, rows), words_each)] or [_hits(text, (), words_each)]
    if len(found) == 1:
        return found[0]
    return F.struct(found[0]["n_words"].alias("n_words"), F.concat(*[part["hits"] for part in found]).alias("hits"))


def words_hit(hits: Column) -> Column:
    """How many words the hits cover, each counted once."""
    start = F.struct(F.lit(0).alias("n"), F.lit(-1).alias("last"))
    return F.aggregate(
        F.array_sort(hits),
        start,
        lambda done, hit: F.struct(
            (done["n"] + F.greatest(F.lit(0), hit["last"] - F.greatest(done["last"], hit["first"] - 1))).alias("n"),
            F.greatest(done["last"], hit["last"]).alias("last"),
        ),
        lambda done: done["n"].cast("long"),
    )
