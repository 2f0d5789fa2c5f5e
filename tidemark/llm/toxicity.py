"""Toxic documents by a support vector machine over a subsequence string kernel.

Two words are alike when they share letter triples in order, also with other letters between them, which
count less the wider they are spread. So an insult is still recognised with an inserted character or a
new ending. The kernel is taken to a few dozen landmark words only (Nyström's method). A document is
as close to a landmark as its closest word.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .fitting import calibrate, labelled_texts, minimize, sigmoid
from .token_ids import spans
from .words import slices, split_words

#: Positions of a triple's second and third letter, and the weight of its spread.
_TRIPLES = [(1, 2, 1.0), (1, 3, 0.7), (2, 3, 0.7), (2, 4, 0.5), (1, 4, 0.5), (3, 4, 0.5)]
#: Letters a to z are 1 to 26; bytes of other letters share five classes; everything else is skipped.
_LETTER = np.zeros(256, np.int64)
_LETTER[97:123] = _LETTER[65:91] = np.arange(1, 27)
_LETTER[128:] = 27 + np.arange(128) % 5
_LEAST = 0.45  # a word below this likeness to every landmark says nothing


def _letters(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The letters of the given words, and how many each has."""
    codes = _LETTER[data[spans(starts, ends - starts)]]
    edges = np.concatenate([[0], np.cumsum(ends - starts)])
    before = np.concatenate([[0], np.cumsum(codes > 0)])
    return codes[codes > 0], np.diff(before[edges])


def _triples(letters: np.ndarray, sizes: np.ndarray):
    """Number of the word, code and weight of every triple."""
    word = np.repeat(np.arange(len(sizes)), sizes)
    for second, third, weight in _TRIPLES:
        n = len(letters) - third
        if n > 0:
            inside = np.flatnonzero(word[:n] == word[third:])
            yield word[inside], letters[inside] << 10 | letters[inside + second] << 5 | letters[inside + third], weight


@dataclass
class ToxicityModel:
    landmarks: np.ndarray  # by triple and landmark; each landmark is 1 alike to itself
    weights: np.ndarray
    slope: np.ndarray

    def __post_init__(self):
        self.known = self.landmarks.max(1, initial=0)

    def likeness(self, letters: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words that are close to any landmark, and their likeness to all of them."""
        bound = np.zeros(len(sizes))
        for word, code, weight in _triples(letters, sizes):
            bound += np.bincount(word, self.known[code] * weight, len(sizes))
        some = np.flatnonzero(bound >= _LEAST)  # no likeness can exceed its bound
        edges = np.cumsum(sizes) - sizes
        alike = np.zeros((len(some), self.landmarks.shape[1]))
        for part in np.array_split(np.arange(len(some)), len(some) // 2000 + 1):
            own = some[part]
            for word, code, weight in _triples(letters[spans(edges[own], sizes[own])], sizes[own]):
                if len(word):
                    at = np.flatnonzero(np.diff(word, prepend=-1))
                    alike[part[word[at]]] += weight * np.add.reduceat(self.landmarks[code], at, axis=0)
        close = alike.max(1, initial=0) >= _LEAST
        return some[close], np.minimum(alike[close], 1)

    def features(self, texts: pa.Array) -> np.ndarray:
        """A document's likeness to each landmark: that of its closest word."""
        words = split_words(texts)
        _, first, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
        some, alike = self.likeness(*_letters(words.data, words.starts[first], words.ends[first]))
        row = np.full(len(first), -1)
        row[some] = np.arange(len(some))
        row = row[which]
        found, text = np.flatnonzero(row >= 0), words.text_of_word()
        out = np.zeros((len(texts), self.landmarks.shape[1]))
        pairs = np.unique(np.stack([text[found], row[found]], 1), axis=0)
        if len(pairs):
            at = np.flatnonzero(np.diff(pairs[:, 0], prepend=-1))
            for part in np.array_split(np.arange(len(at)), len(pairs) // 20_000 + 1):
                if len(part):
                    a, b = at[part[0]], at[part[-1] + 1] if part[-1] + 1 < len(at) else len(pairs)
                    out[pairs[at[part], 0]] = np.maximum.reduceat(alike[pairs[a:b, 1]], at[part] - a, axis=0)
        return out

    def score(self, texts: pa.Array) -> np.ndarray:
        margin = self.features(texts) @ self.weights[:-1] + self.weights[-1]
        return sigmoid(self.slope[0] * margin + self.slope[1])


def choose_landmarks(texts: list[str], label: np.ndarray, most: int) -> list[bytes]:
    """Words that mark toxic documents best: found in many of them and in hardly any other."""
    toxic, other = Counter(), Counter()
    clean = bytes.maketrans(b"".join(bytes([b]) for b in range(128) if not _LETTER[b]), b" " * (128 - 52))
    for text, bad in zip(texts, label):
        own = {w for w in text.encode().lower().translate(clean).split() if len(w) > 3}
        (toxic if bad else other).update(own)
    share = max(1, len(label) - label.sum()) / max(1, label.sum())
    gain = {w: n * np.log(n * share / (other[w] + 0.5)) for w, n in toxic.items() if n * share > 4 * (other[w] + 0.5) and n > 1}
    chosen, tables = [], []
    for word in sorted(gain, key=lambda w: (-gain[w], w))[:20 * most]:
        own = _triple_weights(word)
        # A longer form of a chosen word would only repeat it.
        if own and len(chosen) < most and all(_share(own, table) < 0.7 for table in tables):
            chosen.append(word)
            tables.append(own)
    return chosen


def _triple_weights(word: bytes) -> dict[int, float]:
    letters, sizes = _letters(np.frombuffer(word, np.uint8), np.zeros(1, np.int64), np.array([len(word)]))
    out: dict[int, float] = {}
    for _, codes, weight in _triples(letters, sizes):
        for code in codes.tolist():
            out[code] = out.get(code, 0) + weight
    return out


def _share(word: dict[int, float], landmark: dict[int, float]) -> float:
    return sum(w * landmark.get(c, 0) for c, w in word.items()) / sum(w * w for w in landmark.values())


def fit_toxicity(texts: list[str], label: np.ndarray, most_landmarks: int = 48, decay: float = 1e-2) -> ToxicityModel:
    words = choose_landmarks(texts, label, most_landmarks)
    table = np.zeros((1 << 15, max(1, len(words))), np.float32)
    ends = np.cumsum([len(w) for w in words], dtype=np.int64)
    letters, sizes = _letters(np.frombuffer(b"".join(words), np.uint8), ends - [len(w) for w in words], ends)
    for word, code, weight in _triples(letters, sizes):
        np.add.at(table, (code, word), weight)
    length = np.sqrt(np.maximum((table * table).sum(0, dtype=np.float64), 1e-9))
    kernel = table.T @ table / np.outer(length, length)
    table /= (length * length).astype(np.float32)
    model = ToxicityModel(table, np.zeros(table.shape[1] + 1), np.array([1.0, 0.0]))
    if not words:
        model.slope = calibrate(np.zeros(len(label)), label)
        return model
    array = pa.array(texts, pa.string())
    x = np.concatenate([model.features(array.slice(i, 500)) for i in range(0, len(texts), 500)])
    # Nyström: coordinates in which inner products equal the kernel between landmarks of length one
    value, basis = np.linalg.eigh(kernel)
    root = (length / length.mean())[:, None] * (basis / np.sqrt(np.maximum(value, 0.1)) @ basis.T)
    z, sign = x @ root, 2 * label - 1
    balance = np.where(label > 0, 0.5 / max(label.mean(), 1e-9), 0.5 / max(1 - label.mean(), 1e-9))

    def gradient(w: np.ndarray) -> np.ndarray:
        short = balance * sign * np.maximum(0, 1 - sign * (z @ w[:-1] + w[-1]))
        return -2 * np.append(z.T @ short, short.sum()) / len(sign) + decay * np.append(w[:-1], 0)

    w = minimize(gradient, np.zeros(z.shape[1] + 1), 600)
    model.weights = np.append(root @ w[:-1], w[-1])
    model.slope = calibrate(x @ model.weights[:-1] + model.weights[-1], label)
    return model


def score_toxicity(docs: DataFrame, labelled: DataFrame, labels: DataFrame, most_labelled: int = 5000) -> DataFrame:
    """``doc_id, score`` of every document: the probability that its toxicity label is 1.

    The machine learns from at most ``most_labelled`` documents of ``labelled`` that have a ``toxic`` label.
    A null text counts as empty. Repeated rows are scored alike.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_toxicity(*labelled_texts(labelled, labels, "toxic", most_labelled)))

    def run(batches):
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.value.score(batch.column("text")))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")
