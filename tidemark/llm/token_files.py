"""Token ids of a corpus in compact files, and reading them back.

The most frequent id gets rank 0, the next rank 1 and so on. A rank takes one to four bytes, low byte
first; how many is kept apart, two bits each, in control bytes that cover four ranks. Frequent ids thus
take ten bits, and a reader finds all positions by looking the control bytes up in a table.

A written folder holds ``ids`` (one record per document, ascending by id: ``part, doc_id, n_tokens,
control, data``) and ``ranks`` (``rank, id``), both Parquet, so any store that Spark can write will do.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import scratch_path
from .token_ids import encoder, spans, tokenizer_file
from .words import slices

#: Bytes taken by each of the four ranks that a control byte covers.
_SIZES = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def encode_ranks(ranks: np.ndarray, counts: np.ndarray) -> tuple[list[bytes], list[bytes]]:
    """Control and data bytes of each document, given all ranks in one array and how many each has."""
    ranks = ranks.astype("<u4")
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    groups = -(-counts // 4)
    codes = np.zeros(int(groups.sum()) * 4, np.uint8)
    codes[spans((np.cumsum(groups) - groups) * 4, counts)] = extra
    control = codes.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    ends = np.concatenate([[0], np.cumsum(extra + 1, dtype=np.int64)])[np.concatenate([[0], np.cumsum(counts)])]
    edges = np.concatenate([[0], np.cumsum(groups)])
    return ([control[a:b].tobytes() for a, b in zip(edges, edges[1:])],
            [data[a:b].tobytes() for a, b in zip(ends, ends[1:])])


def decode_ranks(control: bytes, data: bytes, counts: np.ndarray | int) -> np.ndarray:
    """The ranks of one document, or of several whose bytes are joined, given how many each has."""
    counts = np.atleast_1d(counts)
    groups = -(-counts // 4)
    sizes = _SIZES[np.frombuffer(control, np.uint8)].ravel()[spans((np.cumsum(groups) - groups) * 4, counts)]
    starts = np.cumsum(sizes) - sizes
    padded = np.frombuffer(data + b"\0\0\0", np.uint8).astype(np.uint32)
    ranks = padded[starts]
    for i in (1, 2, 3):
        longer = np.flatnonzero(sizes > i)
        ranks[longer] |= padded[starts[longer] + i] << np.uint32(8 * i)
    return ranks


def _tokenize(path: str, end_id: int):
    def run(batches):
        for batch in slices(batches):
            ids, counts = encoder(path).encode([t or "" for t in batch.column("text").to_pylist()], end_id)
            ends = np.cumsum(counts)
            blobs = [ids[a:b].astype("<u4" if ids.itemsize > 2 else "<u2").tobytes() for a, b in zip(ends - counts, ends)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts), pa.array(blobs, pa.binary())], ["doc_id", "n_tokens", "ids"])
    return run


def _joined(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a batch and each document's count; the width of an id follows from both."""
    counts = np.asarray(batch.column("n_tokens"))
    raw = b"".join(batch.column("ids").to_pylist())
    return np.frombuffer(raw, "<u2" if len(raw) == 2 * counts.sum() else "<u4"), counts


def _count_ids(batches):
    total = np.zeros(0, np.int64)
    for batch in batches:
        found = np.bincount(_joined(batch)[0], minlength=len(total))
        found[:len(total)] += total
        total = found
    ids = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "n"])


def _encode(rank_of):
    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids, counts = _joined(part)
                control, data = encode_ranks(rank_of.value[ids], counts)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("n_tokens"), pa.array(control, pa.binary()),
                     pa.array(data, pa.binary())], ["doc_id", "n_tokens", "control", "data"])
    return run


def write_token_files(docs: DataFrame, path: str, vocabulary: str = "byte_bpe_50k.json",
                      folder: str | None = None, end_id: int = 2) -> None:
    """Tokenize every whole text and write the ids under ``path`` in ascending order of doc_id.

    A null or empty text is its end id alone. Rows without an id come first; repeated rows are all kept.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    raw = scratch_path(spark, "token-ids")
    (texts.mapInArrow(_tokenize(tokenizer_file(vocabulary, folder), end_id), "doc_id long, n_tokens long, ids binary")
     .write.option("compression", "zstd").parquet(raw))
    tokens = spark.read.parquet(raw)
    order = (tokens.select("n_tokens", "ids").mapInArrow(_count_ids, "id long, n long")
             .groupBy("id").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "id").select("id").toPandas()["id"])
    ranks = np.zeros(int(order.max()) + 1 if len(order) else 1, np.uint32)  # at most one per vocabulary entry
    ranks[order.to_numpy(np.int64)] = np.arange(len(order))
    spark.createDataFrame([(r, int(i)) for r, i in enumerate(order)], "rank int, id int").coalesce(1).write.parquet(f"{path}/ranks")
    # Dealt by id before they are encoded: Spark reads what it deals by range twice, first to find the ranges.
    (tokens.repartitionByRange(F.col("doc_id").asc_nulls_first()).sortWithinPartitions(F.col("doc_id").asc_nulls_first())
     .mapInArrow(_encode(spark.sparkContext.broadcast(ranks)), "doc_id long, n_tokens long, control binary, data binary")
     .select(F.spark_partition_id().alias("part"), "*").write.parquet(f"{path}/ids"))


def _decode(id_of):
    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                counts = np.asarray(part.column("n_tokens"))
                ids = id_of.value[decode_ranks(*(b"".join(part.column(c).to_pylist()) for c in ("control", "data")), counts)]
                ends = np.cumsum(counts)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("part", "doc_id", "n_tokens")),
                     pa.array([ids[a:b].tobytes() for a, b in zip(ends - counts, ends)], pa.binary())],
                    ["part", "doc_id", "n_tokens", "ids"])
    return run


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``part, doc_id, n_tokens, ids`` of every written document; ids are little-endian 32-bit numbers."""
    ranks = spark.read.parquet(f"{path}/ranks").orderBy("rank").toPandas()["id"]
    id_of = spark.sparkContext.broadcast(ranks.to_numpy("<u4"))
    return spark.read.parquet(f"{path}/ids").mapInArrow(_decode(id_of), "part int, doc_id long, n_tokens long, ids binary")


def with_token_starts(documents: DataFrame) -> DataFrame:
    """Add ``start``, the number of ids in all documents before each one, to rows of ``read_token_files``.

    Whole parts are added up first, so a window never spans more than one written part.
    """
    parts = documents.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("part").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    return (documents.withColumn("inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
            .join(F.broadcast(parts), "part").withColumn("start", F.col("before") + F.col("inside"))
            .drop("before", "inside"))
