"""Personal data in texts: spans found by patterns and judged by weak supervision.

Plain patterns find e-mail addresses, IP addresses, card numbers (with a valid
check digit) and phone numbers; these spans always stay.  Wider patterns add
candidates of the same and of other kinds.  Three labelers vote on every
candidate: its form (a strict pattern or check digits), a gazetteer (known
country codes, titles, mail words) and its context (telling words just before
it).  Expectation maximisation over the counts of all vote patterns estimates
how reliable each labeler is, and the posterior labels train a logistic
classifier over the votes and the kind, which decides about the candidates.

Everything runs as Spark expressions.  Only the counts of the vote patterns,
at most a few dozen rows, come to the driver.  Null and empty texts have no
spans.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.functions.lineage import cut_lineage

BASE_KINDS = ["email", "ip", "card", "phone"]

#: Leftmost matches of these are the base spans.  The possessive quantifiers and
#: the look at the character before (or the end of the last match, ``\\G``) change
#: no match; they keep the search linear on very long runs of characters.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

#: Wider patterns by kind: addresses written out, national phone numbers after a
#: telling word, social security numbers, account numbers, names after a title.
WIDER = {
    "email": r"(?<![A-Za-z0-9._-])[A-Za-z0-9][A-Za-z0-9._-]{0,63}+ ?[\[(](?i:at)[\])] ?[A-Za-z0-9-]{1,63}+(?: ?[\[(](?i:dot)[\])] ?[A-Za-z0-9-]{1,63}+)++",
    "phone": r"(?<![0-9+.-])\(?0?[0-9]{2,4}\)?[ -][0-9]{3,4}[ -][0-9]{3,5}(?![0-9-])",
    "ssn": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "name": r"(?<!\p{L})(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Monsieur|Madame|Señor|Señora)\.? \p{Lu}\p{Ll}{1,30}+(?: \p{Lu}\p{Ll}{1,30}+)?",
}
#: Characters without which a wider pattern can't match.
_SIGNS = {"email": r"(?i)[\[(]at[\])]", "phone": r"[0-9][) -]++[0-9]{3,4}[ -][0-9]{3}", "ssn": r"[0-9]-[0-9]{2}-[0-9]", "iban": r"[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}", "name": None}

#: Words before a span that tell its kind.
CONTEXT = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|write|reach)\b",
    "phone": r"(?i)\b(?:phone|tel|telephone|call|fax|mobile|cell|telefon|tél|teléfono)\b",
    "ssn": r"(?i)\b(?:ssn|social security)\b",
    "iban": r"(?i)\b(?:iban|account|konto|compte|cuenta|bank)\b",
    "name": r"(?i)\b(?:dear|name|signed|contact|patient|client|born)\b",
}
#: Common forms of the parts of a span.
GAZETTEER = {
    "email": r"(?i)(?:com|org|net|edu|gov|de|fr|es|io|uk)$",
    "phone": r"^\(?(?:0|800|888|877|866|855)",
    "ssn": r"^(?!000|666|9)",
    "iban": r"^(?:AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE)",
    "name": r"^(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau)\b",
}
#: Strict forms.
FORM = {
    "email": r"^[^ ]++$",
    "phone": r"^\(?[0-9]{3}\)?[ -][0-9]{3}[ -][0-9]{4}$",
    "ssn": r"^(?!...-00|.*-0000)",
    "iban": r"^[A-Z]{2}[0-9]{2}(?: [A-Z0-9]{4})+(?: [A-Z0-9]{1,3})?$|^[A-Z]{2}[0-9]{2}[0-9]{10,}$",
    "name": r" \p{Lu}\p{Ll}+ \p{Lu}\p{Ll}+$",
}
_BEFORE = 40
VOTES = ["form", "gazetteer", "context"]


def spans_of(text: Column, pattern: str, kind: str) -> Column:
    """Leftmost matches as ``kind, start, end, match``, offsets in code points.

    The texts between the matches give the offsets.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def placed(found: Column) -> Column:
        gaps = F.split(text, pattern, -1)
        start = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<kind: string, start: int, end: int, match: string>>").alias("spans"))

        def add(seen: Column, at: Column) -> Column:
            match = found[at]
            begin = seen["end"] + F.length(gaps[at])
            end = begin + F.length(match)
            span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), match.alias("match"))
            return F.struct(end.alias("end"), F.concat(seen["spans"], F.array(span)).alias("spans"))

        return F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), start, add)["spans"]

    return F.when(F.size(matches) > 0, placed(matches))


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a string of digits is right."""

    def add(total: Column, at: Column) -> Column:
        digit = F.substring(digits, -at, F.lit(1)).cast("int") * F.when(at % 2 == 0, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"


def _holds(kind: str) -> Callable[[Column], Column]:
    """Whether a match of a plain pattern is a span."""
    checks = {
        "email": lambda match: match.isNotNull(),
        "ip": lambda match: match.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"),
        "card": lambda match: F.when(F.length(_digits(match)).between(12, 19), passes_luhn(_digits(match))).otherwise(False),
        "phone": lambda match: F.length(_digits(match)).between(9, 15),
    }
    return lambda span: checks[kind](span["match"])


def _candidate(text: Column, kind: str) -> Callable[[Column], Column]:
    """Gives a span its votes: 1 for, 0 against."""
    return lambda span: _voted(text, span, kind)


def _voted(text: Column, span: Column, kind: str) -> Column:
    before = F.substring(text, F.greatest(F.lit(1), span["start"] + 1 - _BEFORE), F.least(span["start"], F.lit(_BEFORE)))
    votes = {"form": span["match"].rlike(FORM[kind]), "gazetteer": span["match"].rlike(GAZETTEER[kind]), "context": before.rlike(CONTEXT[kind])}
    return F.struct(span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end"), *[vote.cast("int").alias(name) for name, vote in votes.items()])


def learn_votes(counts: dict[tuple[str, int, int, int], int], rounds: int = 50) -> set[tuple[str, int, int, int]]:
    """Vote patterns that are accepted; ``counts`` has how often each kind and pattern of votes occurs."""
    if not counts:
        return set()
    kinds = sorted({kind for kind, *_ in counts})
    votes = np.array([pattern[1:] for pattern in counts], float)
    weight = np.array(list(counts.values()), float)
    # Each labeler is taken to be better than chance to begin with, and keeps a prior count.
    right, wrong, share = np.full(3, 0.7), np.full(3, 0.2), 0.5
    posterior = np.zeros(len(votes))
    for _ in range(rounds):
        yes = share * np.prod(np.where(votes == 1, right, 1 - right), axis=1)
        no = (1 - share) * np.prod(np.where(votes == 1, wrong, 1 - wrong), axis=1)
        posterior = yes / (yes + no)
        for rates, part, prior in ((right, weight * posterior, 7), (wrong, weight * (1 - posterior), 2)):
            rates[:] = (part @ votes + prior) / (part.sum() + 10)
        share = (weight @ posterior + 5) / (weight.sum() + 10)
    x = np.column_stack([votes, [[kind == pattern[0] for kind in kinds] for pattern in counts]]).astype(float)
    coefficients = np.zeros(x.shape[1])
    for _ in range(rounds):  # Newton steps of the classifier, each pattern as often as it occurs
        found = 1 / (1 + np.exp(-x @ coefficients))
        bend = x.T @ (x * (weight * found * (1 - found))[:, None]) + 0.1 * np.eye(x.shape[1])
        coefficients += np.linalg.solve(bend, x.T @ (weight * (posterior - found)) - 0.1 * coefficients)
    return {pattern for pattern, score in zip(counts, x @ coefficients, strict=True) if score > 0}


def find_personal_data(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``base`` and ``spans`` for each row of ``docs``.

    ``base`` holds the spans of the plain patterns and ``spans`` those and the
    accepted candidates, each as ``start, rank, kind, end`` by start and then
    by kind in the order of ``BASE_KINDS`` with other kinds after them.
    """
    words = F.coalesce(F.col(text), F.lit(""))
    kinds = [*BASE_KINDS, *(kind for kind in WIDER if kind not in BASE_KINDS)]
    none = F.array().cast("array<struct<start: int, rank: int, kind: string, end: int>>")
    no_votes = F.array().cast("array<struct<kind: string, start: int, end: int, form: int, gazetteer: int, context: int>>")

    def ordered(spans: Column) -> Column:
        rank = reduce(lambda out, k: F.when(spans["kind"] == kinds[k], k).otherwise(out), range(len(kinds)), F.lit(len(kinds)))
        return F.struct(spans["start"].alias("start"), rank.alias("rank"), spans["kind"].alias("kind"), spans["end"].alias("end"))

    found = docs.select(F.col(key), words.alias("words"))
    found = found.select("*", *[spans_of(F.col("words"), pattern, kind).alias(f"b_{kind}") for kind, pattern in PATTERNS.items()],
                         *[(F.when(F.col("words").rlike(_SIGNS[kind]), spans_of(F.col("words"), pattern, kind)) if _SIGNS[kind] else spans_of(F.col("words"), pattern, kind)).alias(f"w_{kind}") for kind, pattern in WIDER.items()])
    base = F.array_sort(F.concat(none, *[F.coalesce(F.transform(F.filter(f"b_{kind}", _holds(kind)), ordered), none) for kind in BASE_KINDS]))
    wider = F.concat(no_votes, *[F.coalesce(F.transform(f"w_{kind}", _candidate(F.col("words"), kind)), no_votes) for kind in WIDER])
    found = cut_lineage(found.select(key, base.alias("base"), wider.alias("wider")))
    # A candidate that touches a base span is no news.
    apart = F.filter("wider", lambda new: ~F.exists("base", lambda old: (old["start"] < new["end"]) & (new["start"] < old["end"])))
    found = found.withColumn("wider", apart)
    patterns = found.select(F.explode("wider").alias("c")).groupBy("c.kind", *[f"c.{vote}" for vote in VOTES]).count().collect()
    accepted = learn_votes({tuple(row)[:4]: row["count"] for row in patterns})
    code = lambda span: F.concat_ws(" ", span["kind"], *[span[vote].cast("string") for vote in VOTES])
    added = F.filter("wider", lambda span: code(span).isin([" ".join(map(str, pattern)) for pattern in sorted(accepted)])) if accepted else F.slice("wider", 1, 0)
    return found.select(key, "base", F.array_sort(F.concat("base", F.transform(added, ordered))).alias("spans"))


def joined(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` with commas between."""
    return F.concat_ws(",", F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"].cast("string"), span["end"].cast("string"))))


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of spans that overlap the first counts."""
    start = F.struct(F.lit(0).alias("done"), F.array().cast("array<string>").alias("parts"))

    def add(seen: Column, span: Column) -> Column:
        kept = F.substring(text, seen["done"] + 1, span["start"] - seen["done"])
        parts = F.concat(seen["parts"], F.array(kept, F.concat(F.lit("["), span["kind"], F.lit("]"))))
        return F.when(span["start"] >= seen["done"], F.struct(span["end"].alias("done"), parts.alias("parts"))).otherwise(
            F.struct(F.greatest(seen["done"], span["end"]).alias("done"), seen["parts"].alias("parts"))
        )

    def end(seen: Column) -> Column:
        return F.concat(F.array_join(seen["parts"], ""), F.substring(text, seen["done"] + 1, F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, add, end)).otherwise(text)
