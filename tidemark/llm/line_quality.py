"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. The field sees what the line and both its neighbours look like, and how likely
it is that the state changes from one line to the next. Only whole documents are labelled, so a
document's lines are trained on its label. A document's quality is the probability of its lines being
good, weighted by their lengths and calibrated.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .fitting import calibrate, labelled_texts, minimize, sigmoid
from .words import slices, split_words

#: Byte classes whose shares describe a line.
_CLASSES = [bytes(range(65, 91)), bytes(range(48, 58)), b"#*$%&<>@^~=", b"|{}[]\\", b"!?", b".,;:", bytes(range(128, 256))]
_TABLES = [np.isin(np.arange(256), list(c)).astype(np.int32) for c in _CLASSES]
_LINES_AT_ONCE = 64  # training cuts longer documents into chains of so many lines


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines, their lengths in bytes, and where each text's lines begin; a text has one at least."""
    words = split_words(texts)
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), np.int64)
    cuts = np.concatenate([[0], np.cumsum(sizes)])
    breaks = np.flatnonzero(words.data == 10) + 1
    owner = np.searchsorted(cuts, breaks - 1, "right") - 1
    starts = np.concatenate([cuts[:-1], breaks])
    order = np.lexsort((starts, np.concatenate([np.arange(len(sizes)), owner])))
    starts, owner = starts[order], np.concatenate([np.arange(len(sizes)), owner])[order]
    ends = np.where(np.append(owner[1:] != owner[:-1], True), cuts[owner + 1], np.append(starts[1:], 0))
    length = ends - starts
    count = lambda flags, a, b: (s := np.concatenate([[0], np.cumsum(flags)]))[b] - s[a]
    first, last = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)
    hashes, n = words.hashes(), np.maximum(last - first, 1)
    again = np.zeros(len(hashes), np.int32)
    again[1:] = hashes[1:] == hashes[:-1]
    shares = [count(table[words.data], starts, ends) / np.maximum(length, 1) for table in _TABLES]
    features = np.stack([*shares, count(again, first, last) / n, (last - first == 0), np.log1p(length) / 5,
                         np.log1p(length / n) / 3], 1)
    return features, length, np.searchsorted(owner, np.arange(len(sizes) + 1))


def _with_neighbours(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    before, after = np.roll(features, 1, 0), np.roll(features, -1, 0)
    before[offsets[:-1]], after[offsets[1:] - 1] = 0, 0
    return np.concatenate([features, before, after, np.ones((len(features), 1))], 1)


def chain_marginals(good: np.ndarray, change: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all chains at once: each line's probability of being good, and of each state pair
    with the next line (summed over lines). ``good`` is a line's log-odds, ``change`` the pairs' log-weights."""
    sizes = np.diff(offsets)
    order = np.argsort(-sizes, kind="stable")
    heads, active = offsets[:-1][order], np.searchsorted(-sizes[order], -np.arange(1, sizes.max(initial=0) + 1), "right")
    own, step = np.stack([1 - (p := sigmoid(good)), p], 1), np.exp(change)
    forward, backward = own.copy(), np.ones_like(own)
    for t, n in enumerate(active[1:], 1):
        at = heads[:n] + t
        f = forward[at - 1] @ step * own[at]
        forward[at] = f / f.sum(1, keepdims=True)
    pairs = np.zeros((2, 2))
    for t in range(len(active) - 1, 0, -1):
        at = heads[:active[t]] + t
        reach = own[at] * backward[at]
        b = reach @ step.T
        joint = forward[at - 1][:, :, None] * step * reach[:, None, :]
        pairs += (joint / joint.sum((1, 2), keepdims=True)).sum(0)
        backward[at - 1] = b / b.sum(1, keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(1), pairs


@dataclass
class LineModel:
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    change: np.ndarray
    slope: np.ndarray

    def margin(self, texts: pa.Array) -> np.ndarray:
        """Log-odds of the length-weighted share of good lines."""
        features, length, offsets = line_features(texts)
        log_odds = _with_neighbours((features - self.centre) / self.scale, offsets) @ self.weights
        good = chain_marginals(log_odds, self.change, offsets)[0]
        share = np.add.reduceat(good * (length + 1), offsets[:-1]) / np.add.reduceat(length + 1, offsets[:-1])
        share = np.clip(share, 1e-6, 1 - 1e-6)
        return np.log(share / (1 - share))

    def score(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self.slope[0] * self.margin(texts) + self.slope[1])


def fit_lines(texts: list[str], label: np.ndarray, decay: float = 0.01) -> LineModel:
    """Fit the field by gradient steps on the labelled chains' likelihood."""
    array = pa.array(texts or [""], pa.string())
    label = label if len(texts) else np.ones(1)
    features, _, offsets = line_features(array)
    centre, scale = features.mean(0), features.std(0) + 0.05
    x = _with_neighbours((features - centre) / scale, offsets)
    state = np.repeat(label, np.diff(offsets))
    chains = np.unique(np.concatenate([offsets, *[np.arange(a, b, _LINES_AT_ONCE) for a, b in zip(offsets, offsets[1:]) if b - a > _LINES_AT_ONCE]]))
    same = np.array([[((1 - state).sum()), 0], [0, state.sum()]]) - np.diag([(1 - state[chains[:-1]]).sum(), state[chains[:-1]].sum()])

    def gradient(w: np.ndarray) -> np.ndarray:
        good, pairs = chain_marginals(x @ w[:-4], w[-4:].reshape(2, 2), chains)
        return np.concatenate([x.T @ (good - state), (pairs - same).ravel()]) / len(state) + decay * w

    w = minimize(gradient, np.zeros(x.shape[1] + 4), 80, 0.15)
    model = LineModel(centre, scale, w[:-4], w[-4:].reshape(2, 2), np.array([1.0, 0.0]))
    model.slope = calibrate(model.margin(array), label)
    return model


def score_quality(docs: DataFrame, labelled: DataFrame, labels: DataFrame, most_labelled: int = 2500) -> DataFrame:
    """``doc_id, score`` of every document: the probability that its quality label is 1.

    The field learns from at most ``most_labelled`` documents of ``labelled`` that have a ``quality`` label.
    A null text counts as empty, which is one empty line. Repeated rows are scored alike.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_lines(*labelled_texts(labelled, labels, "quality", most_labelled)))

    def run(batches):
        for batch in slices(batches):
            texts = batch.column("text").fill_null("")
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.value.score(texts))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")
