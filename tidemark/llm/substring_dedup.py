"""Remove passages that repeat across documents, keeping the copy in the document with the smallest id.

Every window of ``width`` consecutive words is judged. Its key is the smallest hash among the half-length
word runs inside it, so equal windows have equal keys and neighbouring windows mostly share one.

1. Each task counts its keys in a count-min sketch. The merged sketch can only overestimate, so a key
   that it holds once belongs to a window that occurs once, and that window is left out.
2. The remaining stretches of windows with one key are grouped exactly: equal stretches first, then,
   where stretches with the same key differ, window by window.

The sketch has a fixed size. Far beyond the input it suits, it lets more windows through to the exact
grouping and changes no result; ``sketch_bits`` raises its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .store import stored
from .words import slices, split_words, window_hash, word_sums

_ROWS = 2  # independent rows of the sketch
_BLOCK_BITS = 20
_KEYS_HELD = 4_000_000


def _smallest_in(values: np.ndarray, n: int) -> np.ndarray:
    """Minimum of every ``n`` neighbours."""
    span = 1
    while 2 * span <= n:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (n - span)], values[n - span:]) if n > span else values


class _Stretches:
    """Runs of neighbouring windows with the same key, over the texts of one batch."""

    def __init__(self, texts: pa.Array, width: int):
        words = split_words(texts)
        hashes = words.hashes()
        self.sums, self.width, half = word_sums(hashes), width, width // 2
        n = len(hashes)
        if n < width:
            self.starts = self.lengths = self.text = np.zeros(0, np.int64)
            self.keys = np.zeros(0, np.uint64)
            return
        at = np.arange(n - half + 1)
        keys = _smallest_in(window_hash(self.sums, at, at + half), width - half + 1)
        text = words.text_of_word()
        whole = text[:n - width + 1] == text[width - 1:]
        first = whole.copy()
        first[1:] &= ~(whole[:-1] & (keys[1:] == keys[:-1]) & (text[1:len(keys)] == text[:len(keys) - 1]))
        marks = np.flatnonzero(first | ~whole)
        ends = np.append(marks[1:], len(keys))
        real = first[marks]
        self.starts, self.lengths = marks[real], (ends - marks)[real]
        self.keys, self.text = keys[self.starts], text[self.starts]
        self.local = self.starts - words.offsets[self.text]


def _cells(keys: np.ndarray, row: int, bits: int) -> np.ndarray:
    return (keys >> np.uint64((0, 64 - bits)[row])) & np.uint64((1 << bits) - 1)


def _sketch(width: int, bits: int):
    """Each task's sketch in sparse form: per block, its occupied cells and whether they were met again."""
    def flush(keys: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        keys = np.concatenate(keys)
        for row in range(_ROWS):
            cells, counts = np.unique(_cells(keys, row, bits), return_counts=True)
            packed = ((cells & np.uint64((1 << _BLOCK_BITS) - 1)) << np.uint64(1) | (counts > 1)).astype(np.uint32)
            blocks, at = np.unique(cells >> np.uint64(_BLOCK_BITS), return_index=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(blocks.astype(np.int64) + (row << (bits - _BLOCK_BITS))),
                 pa.array([x.tobytes() for x in np.split(packed, at[1:])], pa.binary())], ["block", "cells"])

    def run(batches):
        held, n = [], 0
        for batch in slices(batches):
            held.append(_Stretches(batch.column("text"), width).keys)
            n += len(held[-1])
            if n > _KEYS_HELD:
                yield from flush(held)
                held, n = [], 0
        if n:
            yield from flush(held)
    return run


def _merge(batches):
    """Add up the cells of each block; what stays is one bit per cell: counted more than once."""
    blocks: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, cells in zip(batch.column("block").to_pylist(), batch.column("cells")):
            cells = np.frombuffer(cells.as_buffer(), np.uint32)
            total = blocks.setdefault(block, np.zeros(1 << _BLOCK_BITS, np.uint8))
            at = cells >> 1
            total[at] = np.minimum(total[at] + 1 + (cells & 1), 2)
    for block, total in blocks.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([block]), pa.array([np.packbits(total > 1).tobytes()], pa.binary())], ["block", "repeated"])


def _repeated_stretches(width: int, bits: int, shared):
    def run(batches):
        table = shared.value
        for batch in slices(batches):
            found = _Stretches(batch.column("text"), width)
            keep = np.ones(len(found.keys), bool)
            for row in range(_ROWS):
                cell = _cells(found.keys, row, bits)
                byte = table[row][(cell >> np.uint64(3)).astype(np.int64)]
                keep &= (byte >> (7 - (cell & np.uint64(7))).astype(np.uint8)) & 1 == 1
            starts, lengths = found.starts[keep], found.lengths[keep]
            if not len(starts):
                continue
            offsets = np.concatenate([[0], np.cumsum(lengths)])
            at = np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
            windows = window_hash(found.sums, at, at + width).view(np.int64)
            stretch = window_hash(found.sums, starts, starts + lengths + width - 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.keys[keep].view(np.int64)), pa.array(stretch.view(np.int64)),
                 batch.column("doc_id").take(pa.array(found.text[keep])),
                 pa.array(found.local[keep].astype(np.int32)), pa.array(lengths.astype(np.int32)),
                 pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(windows))],
                ["key", "stretch", "doc_id", "start", "n", "windows"])
    return run


def repeated_windows(docs: DataFrame, width: int = 50, sketch_bits: int = 27) -> DataFrame:
    """Stretches of windows that also start in a document with a smaller id: ``doc_id, start, n``.

    ``start`` is the word where the first of ``n`` consecutive windows begins. Rows without an id are ignored.
    """
    spark = docs.sparkSession
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    blocks = texts.select("text").mapInArrow(_sketch(width, sketch_bits), "block long, cells binary")
    merged = blocks.repartition("block").mapInArrow(_merge, "block long, repeated binary")
    table = np.zeros((_ROWS, 1 << (sketch_bits - 3)), np.uint8)
    flat = table.reshape(-1, 1 << (_BLOCK_BITS - 3))
    for block, bits in merged.toLocalIterator():  # 2 ** (sketch_bits - 2) bytes whatever the input
        flat[block] = np.frombuffer(bits, np.uint8)
    shared = spark.sparkContext.broadcast(table)
    found = stored(texts.mapInArrow(
        _repeated_stretches(width, sketch_bits, shared),
        "key long, stretch long, doc_id long, start int, n int, windows array<long>"))

    firsts = stored(found.groupBy("key", "stretch").agg(F.min("doc_id").alias("first_doc")))
    later = (found.select("key", "stretch", "doc_id", "start", "n").join(firsts, ["key", "stretch"])
             .where("doc_id > first_doc").select("doc_id", "start", "n"))
    # Stretches that share a key but differ may still share some windows.
    mixed = firsts.groupBy("key").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("key")
    unsure = firsts.join(mixed, "key", "left_semi").withColumnRenamed("first_doc", "doc_id")
    single = (found.join(unsure, ["key", "stretch", "doc_id"], "left_semi")
              .select("doc_id", "start", F.posexplode("windows").alias("i", "window")))
    owners = single.groupBy("window").agg(F.min("doc_id").alias("owner"))
    partly = (single.join(owners, "window").where("doc_id > owner")
              .select("doc_id", (F.col("start") + F.col("i")).alias("start"), F.lit(1).alias("n")))
    return later.unionByName(partly)


def _cut(width: int):
    def run(batches):
        for batch in slices(batches):
            words = split_words(batch.column("text"))
            ranges = batch.column("ranges")
            total = np.diff(words.offsets)
            removed, texts = np.zeros(len(total), np.int64), batch.column("text").to_pylist()
            for i in np.flatnonzero(np.asarray(ranges.is_valid())):
                change = np.zeros(total[i] + 1, np.int64)
                pairs = np.asarray(ranges[i].values.flatten()[0]), np.asarray(ranges[i].values.flatten()[1])
                np.add.at(change, np.minimum(pairs[0], total[i]), 1)
                np.add.at(change, np.minimum(pairs[0] + pairs[1] + width - 1, total[i]), -1)
                gone = np.cumsum(change[:-1]) > 0
                removed[i] = gone.sum()
                own, base = slice(words.offsets[i], words.offsets[i + 1]), words.offsets[i]
                starts = words.starts[own]
                edges = np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]]).astype(np.int8)))
                ends = np.append(starts, words.ends[own][-1] if len(starts) else 0)
                texts[i] = b"".join(words.data[ends[a]:ends[b]].tobytes()
                                    for a, b in zip(edges[::2], edges[1::2])).decode()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(total), pa.array(removed)],
                ["doc_id", "text", "n_words", "n_removed"])
    return run


def remove_repeated_passages(docs: DataFrame, width: int = 50, sketch_bits: int = 27) -> DataFrame:
    """``doc_id, text, n_words, n_removed`` of every document, repeated passages cut from its text.

    A word goes when a window of ``width`` words that covers it also starts in a document with a smaller
    id. What is kept keeps its own white space; a text without repeats stays as it is, null included.
    Texts of fewer than ``width`` words never change. Rows that share an id are cut alike.
    """
    ranges = (repeated_windows(docs, width, sketch_bits).groupBy("doc_id")
              .agg(F.collect_list(F.struct("start", "n")).alias("ranges")))
    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(ranges, "doc_id", "left")
            .mapInArrow(_cut(width), "doc_id long, text string, n_words long, n_removed long"))
