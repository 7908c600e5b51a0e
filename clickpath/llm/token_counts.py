"""Token counts of texts under a unigram vocabulary, without making the tokens.

The best segmentation of a text is the one with the highest sum of piece
scores.  An Aho-Corasick automaton lists the pieces that end at each
character, and a dynamic program carries the best score and the number of
pieces on it.  Ties follow the unigram tokenizer's rule: of equal sums that
end at the same character, the one whose last piece starts earliest stays.  A
character without a piece of its own costs ten more than the worst piece, and
counts as one token for each of its UTF-8 bytes.

Pieces hold the space mark only at their start, so a text is counted word by
word, and the counts of frequent words are remembered in each Python worker,
in a table of bounded size.  Null text has no tokens.
"""

from __future__ import annotations

import functools
import os
import re

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from clickpath.llm.remembered import Remembered

SPACE = "▁"
_REMEMBERED = 200_000
_WORDS = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
_INSIDE = re.compile(f"[^{SPACE}]{SPACE}")


class UnigramCounter:
    """Token counts for pieces given with their scores."""

    def __init__(self, scores: dict[str, float]):
        self.single = {piece for piece in scores if len(piece) == 1}
        self.unknown = min(scores.values()) - 10
        self.whole = SPACE not in scores or any(_INSIDE.search(piece) for piece in scores)
        self.pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.of_word = Remembered(self.best, _REMEMBERED)

    def best(self, text: str) -> int:
        """Tokens on the best path through ``text``."""
        scores, counts = [0.0], [0]
        found = self.pieces.iter(text)
        end, piece = next(found, (-1, None))
        for at, character in enumerate(text):
            top = count = None
            while end == at:  # the longest piece comes first
                length, score = piece
                start = at + 1 - length
                score += scores[start]
                if top is None or score > top:
                    top, count = score, counts[start] + 1
                end, piece = next(found, (-1, None))
            if character not in self.single:
                score = scores[at] + self.unknown
                if top is None or score > top:
                    top, count = score, counts[at] + len(character.encode())
            scores.append(top)
            counts.append(count)
        return counts[-1]

    def count(self, text: str) -> int:
        """Tokens of a normalised text, in which the space mark stands for each space."""
        return self.best(text) if self.whole else sum(map(self.of_word.__getitem__, _WORDS.findall(text)))


@functools.cache
def _model(path: str) -> tuple[sentencepiece.SentencePieceProcessor, UnigramCounter]:
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special = (model.is_unknown, model.is_control, model.is_byte, model.is_unused)
    return model, UnigramCounter(
        {model.id_to_piece(i): model.get_score(i) for i in range(len(model)) if not any(f(i) for f in special)}
    )


def piece_file(folder: str | None = None, name: str = "piece_bpe_32k.model") -> str:
    """Path of a piece model in ``folder``, by default in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def count_tokens(text: Column, path: str) -> Column:
    """Number of unigram tokens of a string column, as ``bigint``.

    ``path`` is a piece model that every machine has.  Its pieces, scores and
    text normalisation are used.
    """

    @F.arrow_udf("bigint")
    def unigram_count(texts: pa.Array) -> pa.Array:
        model, counter = _model(path)
        return pa.array(
            [counter.count(model.normalize(text.as_py())) if text.is_valid and len(text.as_py()) else 0 for text in texts],
            pa.int64(),
        )

    return unigram_count(text)
