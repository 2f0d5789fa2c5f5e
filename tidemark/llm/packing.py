"""Pack tokenized documents into training sequences of equal length and balanced attention cost.

A training step takes as long as its slowest sequence, and attention grows with the square of a
document's length. So documents go, costliest first, to the sequence with the lowest cost so far that
still has room. Documents that fit nowhere whole are cut to fill what is left.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .token_ids import encoder, spans, tokenizer_file
from .words import slices

_SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
           "sequence_id long, offset long")


def pack_lengths(lengths: np.ndarray, size: int, square: float) -> tuple[np.ndarray, ...]:
    """Cut and place documents of the given token counts: ``document, start, length, sequence, offset``.

    All sequences are filled to ``size`` except the last few, whose sizes are the powers of two that
    make up the remainder, so no sequence needs padding. ``square`` is the cost of a token pair in one
    document relative to the linear cost of a token.
    """
    doc = np.repeat(np.arange(len(lengths)), lengths // size)
    first = spans(np.zeros(len(lengths), np.int64), lengths // size) * size
    placed = [(d, s, size, i, 0) for i, (d, s) in enumerate(zip(doc.tolist(), first.tolist()))]
    rest = lengths % size
    spare = int(rest.sum()) % size
    tails = [1 << b for b in range(size.bit_length(), -1, -1) if spare >> b & 1]
    room = np.array([size] * (int(rest.sum()) // size) + tails, np.int64)
    taken, cost, base = np.zeros_like(room), np.zeros(len(room)), len(placed)

    def put(d: int, start: int, length: int, at: int) -> None:
        placed.append((d, start, length, base + at, int(taken[at])))
        taken[at] += length
        room[at] -= length
        cost[at] += length + square * length * length

    homeless = []
    for d in np.argsort(-rest, kind="stable"):
        length = int(rest[d])
        if length:
            at = int(np.argmin(np.where(room >= length, cost, np.inf)))
            if room[at] >= length:
                put(int(d), int(lengths[d]) - length, length, at)
            else:
                homeless.append((int(d), int(lengths[d]) - length, length))
    for d, start, length in homeless:
        while length:
            at = int(np.argmin(np.where(room > 0, cost, np.inf)))
            part = min(length, int(room[at]))
            put(d, start, part, at)
            start, length = start + part, length - part
    return tuple(np.array(placed, np.int64).reshape(-1, 5).T)


def _pack(path: str, end_id: int, size: int, square: float, block_tokens: int):
    def emit(doc_ids: list, ids: list[np.ndarray], counts: list[np.ndarray], first: int):
        ids, counts = np.concatenate(ids).astype("<u4"), np.concatenate(counts)
        doc, start, length, sequence, offset = pack_lengths(counts, size, square)
        base = (np.cumsum(counts) - counts)[doc] + start
        for part in np.array_split(np.arange(len(doc)), max(1, len(ids) // 500_000)):
            blobs = [ids[a:b].tobytes() for a, b in zip(base[part], base[part] + length[part])]
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays(doc_ids).take(pa.array(doc[part])), pa.array(start[part]), pa.array(length[part]),
                 pa.array(blobs, pa.binary()), pa.array(counts[doc[part]]), pa.array(sequence[part] + first),
                 pa.array(offset[part])],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
        return int(sequence.max()) + 1

    def run(batches):
        first = TaskContext.get().partitionId() << 33
        doc_ids, ids, counts, held = [], [], [], 0
        for batch in slices(batches):
            found, sizes = encoder(path).encode([t or "" for t in batch.column("text").to_pylist()], end_id)
            doc_ids.append(batch.column("doc_id"))
            ids.append(found)
            counts.append(sizes)
            held += len(found)
            if held >= block_tokens:
                first += yield from emit(doc_ids, ids, counts, first)
                doc_ids, ids, counts, held = [], [], [], 0
        if held:
            yield from emit(doc_ids, ids, counts, first)
    return run


def pack_documents(docs: DataFrame, vocabulary: str = "word_bpe_49k.json", folder: str | None = None,
                   end_id: int = 1, size: int = 2048, square: float = 1 / 2048,
                   block_tokens: int = 2_000_000) -> DataFrame:
    """Pieces of all documents with their token ids and their place in a sequence of ``size`` tokens.

    Each task packs its documents in blocks of about ``block_tokens`` tokens, so nothing is shuffled and
    memory stays bounded. ``ids`` holds little-endian 32-bit ids. A null or empty text is its end id
    alone; repeated rows are packed like any other. Sequence ids are unique but not gapless.
    """
    path = tokenizer_file(vocabulary, folder)
    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(_pack(path, end_id, size, square, block_tokens), _SCHEMA))
