"""Toxic spans and toxicity scores of texts, from a linear-chain conditional random field.

Documents labelled as a whole teach which words are toxic: a feature of a word
(the word itself, its first or its last letters) is telling if nearly all
documents that hold it are labelled toxic, and if enough unlike documents do.
Copies of one document count once.  Words with such a feature in toxic
documents are the labelled tokens on which the field is trained.

The forward-backward pass gives each word its probability of being toxic.
Words without a telling feature all have the same potentials, so a run of them
is one power of a two-by-two matrix, and the pass costs little more than
looking up the words.  The score of a document is the highest probability of
its words; words at 0.5 or more are the offending spans.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.llm.remembered import Remembered

_WORD = re.compile(r"\S+")
_OTHER = re.compile(r"[\W\d_]+")
_REMEMBERED = 100_000
#: Size of a rough table of feature counts, which bounds the memory of training.
_ROUGH = 1 << 20
_WINDOW = 48


def word_features(word: str) -> list[str]:
    """The lower-case letters of a word, and their starts and ends of three to six letters."""
    word = _OTHER.sub("", word).lower()
    if not word:
        return []
    longest = min(6, len(word) - 1)
    return [word, *[f"{word[:n]}-" for n in range(3, longest + 1)], *[f"-{word[-n:]}" for n in range(3, longest + 1)]]


def telling_features(texts: list[str], toxic: list[bool], min_share: float = 0.015, min_documents: int = 8, min_precision: float = 0.95) -> set[str]:
    """Features that nearly only toxic documents hold, and enough of the toxic ones that are unlike each other."""
    vocabularies = [set(text.split()) for text in texts]
    rough = np.zeros(_ROUGH, np.int32)
    for words, label in zip(vocabularies, toxic, strict=True):
        if label and words:
            rough[list({zlib.crc32(f.encode()) % _ROUGH for word in words for f in word_features(word)})] += 1
    holders: dict[str, set[int]] = defaultdict(set)
    groups = set()
    for words, label in zip(vocabularies, toxic, strict=True):
        if label and words:
            alike = min(zlib.crc32(word.encode()) for word in words)  # near copies mostly agree on it
            groups.add(alike)
            for feature in {f for word in words for f in word_features(word)}:
                if rough[zlib.crc32(feature.encode()) % _ROUGH] >= min_documents:
                    holders[feature].add(alike)
    least = max(min_documents, min_share * len(groups))
    counts = {feature: len(alike) for feature, alike in holders.items() if len(alike) >= least}
    clean: dict[str, int] = defaultdict(int)
    features_of = Remembered(lambda word: [f for f in word_features(word) if f in counts], _REMEMBERED)
    for words, label in zip(vocabularies, toxic, strict=True):
        if not label:
            for feature in {f for word in words for f in features_of[word]}:
                clean[feature] += 1
    return {feature for feature, n in counts.items() if n >= min_precision * (n + clean[feature])}


def marginals(emissions: np.ndarray, moves: np.ndarray, times: np.ndarray | float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of the toxic state and of each move between states, for rows of equally many words.

    ``emissions`` are the toxic state's scores; a row starts from the clean state
    and counts as many ``times`` in the sums of moves.
    """
    rows, length = emissions.shape
    potential = np.stack([np.ones_like(emissions), np.exp(emissions)], axis=2)
    step = np.exp(moves)
    forward = np.empty((length + 1, rows, 2))
    forward[0] = [1, 0]
    for t in range(length):
        now = forward[t] @ step * potential[:, t]
        forward[t + 1] = now / now.sum(axis=1, keepdims=True)
    backward = np.ones((rows, 2))
    toxic = np.empty((rows, length))
    moved = np.zeros((2, 2))
    for t in range(length - 1, -1, -1):
        both = forward[t + 1] * backward
        toxic[:, t] = both[:, 1] / both.sum(axis=1)
        ahead = potential[:, t] * backward
        pairs = forward[t][:, :, None] * step * ahead[:, None, :]
        moved += np.tensordot(np.broadcast_to(times, rows) / pairs.sum(axis=(1, 2)), pairs, 1)
        backward = ahead @ step.T
        backward /= backward.sum(axis=1, keepdims=True)
    return toxic, moved


@dataclass
class ToxicSpans:
    """A trained field: weights of telling features, the score of any word, and the moves between states."""

    weights: dict[str, float]
    bias: float
    moves: list[list[float]]

    def __getstate__(self) -> dict:
        return {name: self.__dict__[name] for name in ("weights", "bias", "moves")}

    @cached_property
    def _words(self) -> Remembered:
        return Remembered(self.emission, _REMEMBERED)

    @cached_property
    def _powers(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Eigenvectors and values of the step over a plain word, scaled to a largest value of one."""
        values, vectors = np.linalg.eig(np.exp(self.moves) * [1, np.exp(self.bias)])
        return vectors, values / values[np.argmax(np.abs(values))], np.linalg.inv(vectors)

    @cached_property
    def _plain(self) -> float:
        """Score of a text without telling words: that of one plain word."""
        return self.probabilities([self.bias], [0], 1)[0]

    def emission(self, word: str) -> float:
        return self.bias + sum(self.weights.get(feature, 0.0) for feature in word_features(word))

    def probabilities(self, emissions: list[float], at: list[int], length: int) -> list[float]:
        """Probability of the toxic state for the words at ``at``; all other words have the score ``bias``."""
        step = np.exp(self.moves)
        vectors, values, left = self._powers

        def plain(words: int) -> np.ndarray:
            return vectors * values**words @ left

        forward, before, last = [], np.array([1.0, 0.0]), -1
        for i, emission in zip(at, emissions, strict=True):
            now = before @ plain(i - last - 1) @ step * [1, np.exp(emission)]
            before, last = now / now.sum(), i
            forward.append(before)
        found, behind, last = [], np.ones(2), length
        for k in range(len(at) - 1, -1, -1):
            behind = plain(last - at[k] - 1) @ behind
            both = forward[k] * behind
            found.append(float(both[1] / both.sum()))
            behind = step @ (behind * [1, np.exp(emissions[k])])
            behind, last = behind / behind.sum(), at[k]
        return found[::-1]

    def score(self, text: str) -> tuple[float, list[dict]]:
        """Score of a text and its offending spans, offsets in code points."""
        emissions = list(map(self._words.__getitem__, text.split()))
        if emissions.count(self.bias) == len(emissions):
            return self._plain if emissions else 0.0, []
        at = [i for i, emission in enumerate(emissions) if emission != self.bias]
        found = dict(zip(at, self.probabilities([emissions[i] for i in at], at, len(emissions)), strict=True))
        score = max(found.values())
        if score < 0.5:
            return score, []
        places = ((i, word) for i, word in enumerate(_WORD.finditer(text)) if found.get(i, 0) >= 0.5)
        return score, [{"start": word.start(), "end": word.end(), "probability": found[i]} for i, word in places]

    def find(self, text: Column) -> Column:
        """``score`` and ``spans`` of a string column; null and empty texts score zero."""
        spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("probability", pa.float64())]))

        @F.arrow_udf("score double, spans array<struct<start: bigint, end: bigint, probability: double>>")
        def toxic_spans(texts: pa.Array) -> pa.Array:
            found = [self.score(text.as_py() or "") for text in texts]
            columns = [pa.array([score for score, _ in found], pa.float64()), pa.array([span for _, span in found], spans)]
            return pa.StructArray.from_arrays(columns, ["score", "spans"])

        return toxic_spans(text)


def _windows(words: list[str], known: Iterable[int]) -> list[list[str]]:
    """Pieces of ``_WINDOW`` words that hold a word of ``known``, or the first one."""
    return [words[k * _WINDOW : (k + 1) * _WINDOW] for k in sorted({i // _WINDOW for i in known} or {0})]


def train(texts: list[str], toxic: list[bool], steps: int = 100) -> ToxicSpans:
    """Fit the field by gradient ascent on the likelihood of the labelled tokens."""
    telling = sorted(telling_features(texts, toxic))
    number = {feature: i for i, feature in enumerate(telling)}
    kinds: dict[tuple[int, ...], int] = {(): 0}  # words with the same telling features
    kind_of = Remembered(
        lambda word: kinds.setdefault(tuple(number[f] for f in word_features(word) if f in number), len(kinds)), _REMEMBERED
    )
    tokens, labels = [], []
    for text, label in zip(texts, toxic, strict=True):
        words = text.split()
        for window in _windows(words, (i for i, word in enumerate(words) if kind_of[word])):
            own = [kind_of[word] for word in window] + [0] * (_WINDOW - len(window))
            tokens.append(own)
            labels.append([int(label and kind > 0) for kind in own])
    if not tokens or not telling:
        return ToxicSpans({}, -10.0, [[0.0, 0.0], [0.0, 0.0]])
    distinct, times = np.unique(np.array([tokens, labels]), axis=1, return_counts=True)
    tokens, labels = distinct
    holds = np.zeros((len(kinds), len(telling) + 1))
    for kind, k in kinds.items():
        holds[k, [*kind, -1]] = 1  # the last column is the bias
    before = np.concatenate([np.zeros((len(labels), 1), int), labels[:, :-1]], axis=1)
    every = np.repeat(times, _WINDOW).astype(float)
    moved = np.bincount((2 * before + labels).ravel(), every, 4).reshape(2, 2)
    weights = np.zeros(len(telling) + 5)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        emissions = holds @ weights[:-4]
        found, expected = marginals(emissions[tokens], weights[-4:].reshape(2, 2), times)
        surplus = np.bincount(tokens.ravel(), (labels - found).ravel() * every, len(kinds))
        slope = np.concatenate([surplus @ holds, (moved - expected).ravel()]) - 0.1 * weights
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        weights += 0.2 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
    return ToxicSpans(dict(zip(telling, weights.tolist(), strict=False)), float(weights[-5]), weights[-4:].reshape(2, 2).tolist())


def train_on(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "toxic", max_rows: int = 4_000) -> ToxicSpans:
    """Train on at most ``max_rows`` labelled documents, picked by a hash of their keys."""
    labelled = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(key, F.col(label).alias("is_toxic"))
    picked = labelled.orderBy(F.xxhash64(key), key).limit(max_rows)
    rows = docs.select(key, F.col(text).alias("words")).join(picked, key).select("words", "is_toxic").toPandas()
    rows = rows.assign(words=rows["words"].fillna("")).sort_values(["words", "is_toxic"])  # the same model for any order of rows
    return train(rows["words"].tolist(), (rows["is_toxic"] == 1).tolist())
