"""Fill-in-middle: documents cut in three and put into a new order.

A model that learns to fill a gap sees the text before and after it first, each
announced by a sentinel, and then the middle.  A document here is a table of
pieces, stretches of buffers that never change: the text and the sentinels.
Cutting splits a piece, a form is an order of the pieces, and the inverse
order gives the text back.  Digests are fed piece by piece.

Where a document is cut, and which form it gets, depends on its key and a seed
alone, so a repeated run gives the same result.  A null text counts as empty
and a null key as an empty one.  Texts that are empty or hold a sentinel stay
as they are, in the form ``plain``.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: What announces the prefix, the suffix and the middle.
SENTINELS = ("<P>", "<S>", "<M>")
#: Whole lines with their ends; a text is cut between two units only.
LINES = r"[^\n]*\n|[^\n]+"

#: The pieces prefix, middle, suffix and the three sentinels, in the order of each form.
ORDERS = {"psm": (3, 0, 4, 2, 5, 1), "spm": (4, 2, 3, 0, 5, 1)}

#: A buffer and the first and last offset of a stretch of it, in code points.
Piece = tuple[str, int, int]


def cut(piece: Piece, *offsets: int) -> list[Piece]:
    """``piece`` split at ascending offsets of its buffer."""
    text, start, end = piece
    bounds = (start, *offsets, end)
    return [(text, a, b) for a, b in zip(bounds, bounds[1:], strict=False)]


def arranged(pieces: list[Piece], order: tuple[int, ...]) -> list[Piece]:
    return [pieces[k] for k in order]


def inverse(order: tuple[int, ...]) -> tuple[int, ...]:
    """The order that takes arranged pieces back to their places."""
    return tuple(sorted(range(len(order)), key=order.__getitem__))


def written(pieces: list[Piece]) -> str:
    return "".join([text[start:end] for text, start, end in pieces])


def digest(pieces: list[Piece]) -> str:
    """SHA-256 of the written pieces in UTF-8, without writing them out together."""
    found = hashlib.sha256()
    for text, start, end in pieces:
        found.update(text[start:end].encode())
    return found.hexdigest()


def restored_pieces(text: str, form: str, sentinels: tuple[str, str, str] = SENTINELS) -> list[Piece]:
    """The original text as pieces of a transformed one."""
    whole = (text, 0, len(text))
    if form == "plain":
        return [whole]
    bounds: list[int] = []
    for k in ORDERS[form]:
        if k > 2:
            start = text.index(sentinels[k - 3], bounds[-1] if bounds else 0)
            bounds += [start, start + len(sentinels[k - 3])]
    return arranged(cut(whole, *bounds)[1:], inverse(ORDERS[form]))[:3]


def _numbers(key: str, seed: int) -> list[int]:
    """Four numbers that depend on the key and the seed."""
    found = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    return [int(found[k : k + 8], 16) for k in range(0, 32, 8)]


def fill_in_middle(
    text: Column,
    key: Column,
    *,
    seed: int = 7,
    percent: int = 100,
    suffix_first_percent: int = 50,
    units: str = LINES,
    sentinels: tuple[str, str, str] = SENTINELS,
) -> Column:
    """A struct with the transformed ``text``, its ``form`` and how it was cut.

    ``percent`` of the documents are transformed, and ``suffix_first_percent``
    of those have the suffix before the prefix (``spm``, otherwise ``psm``).
    ``n`` counts the units a text may be cut between, ``prefix_chars`` and
    ``middle_chars`` are null for plain texts, and ``sha256`` is the digest of
    the transformed text.
    """

    @F.arrow_udf("struct<n: long, form: string, prefix_chars: long, middle_chars: long, text: string, sha256: string>")
    def fill_in_middle_of(texts: pa.Array, keys: pa.Array) -> pa.Array:
        ends_of = regex.compile(units).finditer
        fixed = [(sentinel, 0, len(sentinel)) for sentinel in sentinels]
        rows = []
        for value, name in zip(texts, keys, strict=True):
            document = value.as_py() or ""
            ends = [0, *(unit.end() for unit in ends_of(document))]
            one, other, whether, which = _numbers(name.as_py() or "", seed)
            first, last = sorted((one % len(ends), other % len(ends)))
            pieces = [(document, 0, len(document))]
            form, prefix, middle = "plain", None, None
            if document and whether % 100 < percent and not any(sentinel in document for sentinel in sentinels):
                form = "spm" if which % 100 < suffix_first_percent else "psm"
                prefix, middle = ends[first], ends[last] - ends[first]
                pieces = arranged(cut(*pieces, ends[first], ends[last]) + fixed, ORDERS[form])
            rows.append((len(ends) - 1, form, prefix, middle, written(pieces), digest(pieces)))
        types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]
        names = ["n", "form", "prefix_chars", "middle_chars", "text", "sha256"]
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        return pa.StructArray.from_arrays([pa.array(column, kind) for column, kind in zip(columns, types, strict=True)], names)

    return fill_in_middle_of(text, F.coalesce(key.cast("string"), F.lit("")))


def restore(text: Column, form: Column, *, sentinels: tuple[str, str, str] = SENTINELS) -> Column:
    """A struct with the original ``text`` behind a transformed one, and its ``sha256``."""

    @F.arrow_udf("struct<text: string, sha256: string>")
    def restore_text(texts: pa.Array, forms: pa.Array) -> pa.Array:
        found = [restored_pieces(text.as_py() or "", form.as_py() or "plain", sentinels) for text, form in zip(texts, forms, strict=True)]
        return pa.StructArray.from_arrays(
            [pa.array(map(written, found), pa.string()), pa.array(map(digest, found), pa.string())], ["text", "sha256"]
        )

    return restore_text(text, form)
