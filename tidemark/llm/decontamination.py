"""Find benchmark items inside documents, copied word for word or with small changes.

A passage and an item are compared by their shingles, rare ones weighing more. Of every item, just enough
shingles are looked up in the documents that a passage without any of them cannot be similar enough. So each
similar passage is found, whatever was changed in it. Around these places, all passages as long as the item
are compared with it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .token_ids import spans
from .words import SPACE_OR_MARK, Words, slices, split_words, window_hash, word_sums

_ITEMS_AT_ONCE = 20_000


def _shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and where each text's begin."""
    counts = np.maximum(np.diff(words.offsets) - width + 1, 0)
    at = spans(words.offsets[:-1], counts)
    return window_hash(word_sums(words.hashes()), at, at + width), np.concatenate([[0], np.cumsum(counts)])


class _Benchmark:
    """The items' weighted shingles, and a sorted table of those that are looked up.

    An item shorter than a shingle is one shingle of its own length, found where a document repeats it whole.
    """

    def __init__(self, items: list[tuple[int, str]], width: int, least: float, least_words: int):
        words = split_words(pa.array([t for _, t in items], pa.large_string()), lower=True, breaks=SPACE_OR_MARK)
        hashes, bounds = _shingles(words, width)
        sizes = np.diff(words.offsets)
        self.short: dict[int, dict[int, list[int]]] = {}
        for n in range(max(1, least_words), width):
            own, begins = _shingles(words, n)
            for i in np.flatnonzero(sizes == n).tolist():
                self.short.setdefault(n, {}).setdefault(int(own[begins[i]]), []).append(items[i][0])
        self.ids, self.lengths, self.least = [i for i, _ in items], np.diff(bounds), least
        self.shingles: list[dict[int, list[int]]] = [{} for _ in items]  # with their places in the item
        for own, a, b in zip(self.shingles, bounds, bounds[1:]):
            for place, s in enumerate(hashes[a:b].tolist()):
                own.setdefault(s, []).append(place)
        seen = Counter(s for own in self.shingles for s in own)
        self.weight = {s: np.log(1 + len(items) / n) for s, n in seen.items()}
        self.rare = np.log(1 + len(items))
        keys = []
        for i in np.flatnonzero(sizes >= max(width, least_words)).tolist():
            spare = (1 - least) * self.weigh(self.shingles[i]) + 1e-9  # what a similar passage may lack
            for s in sorted(self.shingles[i], key=lambda s: (-self.weight[s], s)):
                keys.append((s, i))
                spare -= self.weight[s]
                if spare < 0:
                    break
        keys.sort()
        self.keys, self.items = np.array([s for s, _ in keys], np.uint64), np.array([i for _, i in keys], np.int64)

    def weigh(self, some: Iterable[int]) -> float:
        return sum(self.weight.get(s, self.rare) for s in some)

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``hashes`` that hold a key, and the item of each; a place comes once per item."""
        first = np.searchsorted(self.keys, hashes)
        place = np.flatnonzero(self.keys[np.minimum(first, len(self.keys) - 1)] == hashes)
        counts = np.searchsorted(self.keys, hashes[place], "right") - first[place]
        return np.repeat(place, counts), self.items[spans(first[place], counts)]

    def best_place(self, there: list[int], i: int, opens: bool, closes: bool) -> tuple[float, int]:
        """Similarity of item ``i`` to the most similar run of its length in ``there``, and where that begins.

        Where the text itself ``opens`` or ``closes``, it may cut the item short, if what is left lies where it should.
        """
        mine, length = self.shingles[i], int(self.lengths[i])
        whole = self.weigh(mine)
        if self.weigh(mine.keys() & there) < self.least * whole - 1e-9:
            return 0.0, 0
        aligned = {at - place for at, s in enumerate(there) for place in mine.get(s, ())}
        inside: Counter[int] = Counter()
        shared = other = top = 0.0
        best = 0, 0
        for end in range(1, len(there) + (length if closes else 1)):
            for at, step in ((end - 1, 1), (end - 1 - length, -1)):
                if 0 <= at < len(there):
                    s = there[at]
                    inside[s] += step
                    if inside[s] == (step > 0):  # it came in for the first time or went out for good
                        weight = step * self.weight.get(s, self.rare)
                        shared, other = (shared + weight, other) if s in mine else (shared, other + weight)
            fits = length <= end <= len(there) or end - length in aligned and (opens or end >= length)
            if fits and shared / (whole + other) > top + 1e-9:
                top, best = shared / (whole + other), (max(0, end - length), end)
        found = set(there[best[0]:best[1]])
        return self.weigh(found & mine.keys()) / self.weigh(found | mine.keys()), best[0]


def _whole_items(words: Words, n: int, items: dict[int, list[int]]) -> Iterator[tuple[int, int, float, int]]:
    """``text, item_id, 1.0, start`` of every item of ``n`` words, where it first stands in a text."""
    hashes, bounds = _shingles(words, n)
    seen = set()
    for at in np.flatnonzero(np.isin(hashes, np.fromiter(items, np.uint64, len(items)))).tolist():
        text = int(np.searchsorted(bounds, at, "right")) - 1
        for item in items[int(hashes[at])]:
            if (text, item) not in seen:
                seen.add((text, item))
                yield text, item, 1.0, at - int(bounds[text])


def _search(shared, width: int):
    def run(batches):
        benchmark = shared.value
        for batch in slices(batches):
            words = split_words(batch.column("text"), lower=True, breaks=SPACE_OR_MARK)
            if short := [row for n, items in benchmark.short.items() for row in _whole_items(words, n, items)]:
                text, item, alike, start = zip(*short)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(text)), pa.array(item, pa.int64()), pa.array(alike), pa.array(start, pa.int64())],
                    ["doc_id", "item_id", "similarity", "start"])
            if not len(benchmark.keys):
                continue
            hashes, bounds = _shingles(words, width)
            place, item = benchmark.look_up(hashes)
            if not len(place):
                continue
            text = np.searchsorted(bounds, place, "right") - 1
            order = np.lexsort((place, item, text))
            place, item, text = place[order], item[order], text[order]
            length = benchmark.lengths[item]
            apart = (np.diff(text) != 0) | (np.diff(item) != 0) | (np.diff(place) >= 2 * length[1:])
            first, last = np.concatenate([[True], apart]), np.concatenate([apart, [True]])
            best: dict[tuple[int, int], tuple[float, int]] = {}
            for t, i, a, b, n in zip(*(x.tolist() for x in (text[first], item[first], place[first], place[last], length[first]))):
                opens, closes = int(bounds[t]), int(bounds[t + 1])
                a, b = max(opens, a - n + 1), min(closes, b + n)
                alike, start = benchmark.best_place(hashes[a:b].tolist(), i, a == opens, b == closes)
                if alike >= benchmark.least and alike > best.get((t, i), (0, 0))[0]:
                    best[t, i] = alike, a + start - opens
            if best:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array([t for t, _ in best])), pa.array([benchmark.ids[i] for _, i in best], pa.int64()),
                     pa.array([a for a, _ in best.values()]), pa.array([s for _, s in best.values()], pa.int64())],
                    ["doc_id", "item_id", "similarity", "start"])
    return run


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, width: int = 5, least: float = 0.75,
                      least_words: int = 1) -> DataFrame:
    """``doc_id, item_id, similarity, start`` of every item found in a document, at its best place.

    Case and ASCII punctuation don't matter. ``start`` is the word where the item begins. Items of fewer than
    ``width`` words match where they stand whole. Benchmarks with very short items, which many clean documents
    hold too, can leave out those of fewer than ``least_words``. Texts without words never match. The benchmark is
    taken in blocks of a fixed number of items, each against all documents. Repeated documents are all reported.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    found = None
    for block in batched(items.toLocalIterator(), _ITEMS_AT_ONCE):
        shared = docs.sparkSession.sparkContext.broadcast(_Benchmark([tuple(r) for r in block], width, least, least_words))
        part = texts.mapInArrow(_search(shared, width), "doc_id long, item_id long, similarity double, start long")
        found = part if found is None else found.unionByName(part)
    if found is None:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, similarity double, start long")
    return found
