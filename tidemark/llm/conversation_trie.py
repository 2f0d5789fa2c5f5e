"""Prefix trie of conversations, built by peeling turns off the ends.

Every prefix of a conversation is a node; conversations that begin alike share nodes. Peeling starts with whole
conversations. Each step groups those that are equal, writes the nodes this yields with the sums over what was
peeled below them, strips the end and goes on with what remains, so nodes are found and summed in one descent
from the deepest level to the root.

A step strips a *stretch*: all last turns up to where another conversation joins or leaves. Turns that no other
conversation shares go at once, and a stretch shared by thousands is grouped once however long it is. The number
of steps is that of joins along one path, not that of turns.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path
from .store import stored

#: The largest number of turns a conversation takes over from another one.
_MOST_SHARED = 8
_TIE_CHARS = 32
_NO_ENDS = hashlib.sha256(b"").hexdigest()
_CHUNK_BYTES = 1 << 16
_PATHS = pa.schema([("conv_id", pa.int64()), ("nodes", pa.list_(pa.binary())), ("bytes_to", pa.list_(pa.int64()))])


def conversation_turns(conversations: DataFrame) -> DataFrame:
    """The turns as conv_id, turn, digest of role and text, and UTF-8 bytes of the text; null counts as empty.

    ``tie`` orders turns with equal numbers: by role, then by the start of the text, then by the digest.
    Rows without a conv_id are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    return (conversations.where("conv_id IS NOT NULL")
            .select("conv_id", F.col("turn").cast("long").alias("turn"), digest.alias("digest"),
                    F.octet_length(text).cast("long").alias("size"),
                    F.struct(role.alias("role"), F.left(text, F.lit(_TIE_CHARS)).alias("start"), digest.alias("digest")).alias("tie")))


def _with_shared_start(batches):
    """Path of every conversation, its first turns taken from the first conversation of its family.

    Rows come sorted by family, conversation and turn. Only one path and the family's start are held.
    """
    family, conv, own, shared = None, None, 0, 0
    start, path, done = [], [], []

    def written():
        rows = [(conv_id, [node for node, _ in path], [size for _, size in path]) for conv_id, path in done]
        done.clear()
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), _PATHS)], schema=_PATHS)

    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("family", "conv_id", "digest", "size", "taken")]
        for at_family, conv_id, digest, size, taken in zip(*columns):
            if conv_id != conv:
                if conv is not None:
                    done.append((conv, path))
                if at_family != family:
                    family, start = at_family, []
                conv, own, shared, path = conv_id, 0, taken, [(b"", 0), *start[:taken]]
            own += 1
            if conv_id == family or own > shared:
                path.append((hashlib.md5(path[-1][0] + digest).digest(), path[-1][1] + size))
                if conv_id == family and own <= _MOST_SHARED:
                    start.append(path[-1])
        if done:
            yield written()
    if conv is not None:
        done.append((conv, path))
        yield written()


def conversation_paths(turns: DataFrame, family: Column, taken: Column) -> DataFrame:
    """One row per conversation with the hashes of all its prefixes, the empty one first, and the bytes up to each.

    A conversation starts with the first ``taken`` turns of the conversation whose id is its ``family`` (none if that
    is absent), then has its own turns after its first ``taken``. ``taken`` is at most 8.
    """
    rows = turns.select("conv_id", "turn", "tie", "digest", "size", family.alias("family"), taken.cast("int").alias("taken"))
    ordered = rows.repartition("family").sortWithinPartitions(
        "family", F.col("conv_id") != F.col("family"), "conv_id", F.col("turn").asc_nulls_first(), "tie")
    return (ordered.select("family", "conv_id", "digest", "size", "taken")
            .mapInArrow(_with_shared_start, "conv_id long, nodes array<binary>, bytes_to array<long>"))


def _in_stretches(paths: DataFrame) -> DataFrame:
    """Each path as its stretches, outermost first: the last node of each and its depth. The root is one of its own.

    A stretch ends where the number of conversations changes from one prefix to the next.
    """
    steps = paths.select("conv_id", F.posexplode("nodes").alias("depth", "node")).where("depth > 0")
    shared = steps.groupBy("node").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    turns = F.array_sort(F.collect_list(F.struct("depth", "node", F.coalesce("n", F.lit(1)).alias("n"))))
    counted = steps.join(shared, "node", "left").groupBy("conv_id").agg(turns.alias("turns"))
    ends = F.filter("turns", lambda x, i: F.coalesce(F.get("turns", i + 1)["n"] != x["n"], F.lit(True)))
    root = F.array(F.struct(F.lit(0).alias("depth"), F.element_at("nodes", 1).alias("node")))
    below = F.transform(ends, lambda x: F.struct(x["depth"].alias("depth"), x["node"].alias("node")))
    return (paths.join(counted, "conv_id", "left")
            .select("conv_id", F.when(F.col("turns").isNull(), root).otherwise(F.concat(root, below)).alias("path"), "bytes_to"))


def _id_chunks(batches):
    """Neighbouring ids of one node joined to texts of bounded size."""
    node, first, ids, size, out = None, None, [], 0, []
    schema = pa.schema([("node", pa.binary()), ("first", pa.int64()), ("ids", pa.string())])

    def flush():
        rows = pa.record_batch([pa.array([r[i] for r in out], f.type) for i, f in enumerate(schema)], schema=schema)
        out.clear()
        return rows

    for batch in batches:
        for at, conv_id in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()):
            if at != node or size > _CHUNK_BYTES:
                if ids:
                    out.append((node, first, ",".join(ids)))
                node, first, ids, size = at, conv_id, [], 0
            ids.append(str(conv_id))
            size += len(ids[-1]) + 1
        if out:
            yield flush()
    if ids:
        out.append((node, first, ",".join(ids)))
        yield flush()


def _chunk_hashes(batches):
    """SHA-256 of each node's chunks joined by commas; they come sorted, and none is kept."""
    node, state, out = None, None, []
    for batch in batches:
        for at, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if at == node:
                state.update(b",")
            else:
                if state:
                    out.append((node, state.hexdigest()))
                node, state = at, hashlib.sha256()
            state.update(ids.encode())
        if out:
            yield pa.RecordBatch.from_pylist([{"node": n, "ends_sha256": h} for n, h in out])
            out = []
    if state:
        yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": state.hexdigest()}])


def _ends(paths: DataFrame) -> DataFrame:
    """Per node, the hash of the sorted ids of the conversations that end there.

    Ids are joined in pieces by range before they meet by node, so a node at which most conversations end
    costs its task a few long texts, read as a stream.
    """
    ends = paths.select(F.element_at("path", -1)["node"].alias("node"), "conv_id")
    pieces = (ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
              .mapInArrow(_id_chunks, "node binary, first long, ids string"))
    return (pieces.repartition("node").sortWithinPartitions("node", "first").select("node", "ids")
            .mapInArrow(_chunk_hashes, "node binary, ends_sha256 string"))


def _peeled(paths: DataFrame, folder: str) -> DataFrame:
    """All stretches with the sums over their subtrees, peeled from the deepest to the root."""
    spark = paths.sparkSession
    whole = paths.select(F.size("path").alias("stretches"), "path", "bytes_to", "conv_id", F.lit(1).cast("long").alias("n_convs"),
                         *[F.lit(0).cast("long").alias(c) for c in ("n_children", "n_leaves", "saved_tokens")])
    whole.write.partitionBy("stretches").parquet(f"{folder}/whole")
    whole = spark.read.schema(whole.schema).parquet(f"{folder}/whole")
    deepest = whole.agg(F.max("stretches")).first()[0] or 0
    remaining = None
    for step in range(deepest, 0, -1):
        met = whole.where(F.col("stretches") == step).drop("stretches")
        met = met if remaining is None else met.unionByName(remaining)
        last, top = F.element_at("path", -1), F.coalesce(F.get("path", F.size("path") - 2)["depth"] + 1, F.lit(0))
        merged = (met.groupBy(last["node"].alias("node"))
                  .agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
                       F.first(F.struct("path", "bytes_to")).alias("way"))
                  .select("node", "conv_id", "n_convs", "n_children", F.greatest("n_leaves", F.lit(1)).alias("n_leaves"),
                          "saved_tokens", "way.*")
                  .withColumns({"top": top, "depth": last["depth"], "parent": F.get("path", F.size("path") - 2)["node"]}))
        merged.write.parquet(f"{folder}/stretches/step={step}")
        done = spark.read.schema(merged.schema).parquet(f"{folder}/stretches/step={step}")
        remaining = done.select(
            F.slice("path", 1, F.size("path") - 1).alias("path"), F.slice("bytes_to", 1, F.col("top")).alias("bytes_to"),
            "conv_id", "n_convs", F.lit(1).cast("long").alias("n_children"), "n_leaves",
            (F.col("saved_tokens") + _saved(F.col("top"))).alias("saved_tokens"))
    return spark.read.schema(merged.schema).parquet(f"{folder}/stretches") if deepest else None


def _saved(depth: Column) -> Column:
    """Tokens saved by a stretch's turns from ``depth`` on: its bytes for every conversation but one."""
    before = F.coalesce(F.get("bytes_to", depth - 1), F.lit(0))
    return (F.col("n_convs") - 1) * (F.get("bytes_to", F.col("depth")) - before)


NODE_COLUMNS = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
                "saved_tokens long, ends_sha256 string")


def conversation_trie(paths: DataFrame) -> DataFrame:
    """One row per distinct prefix of the conversations in ``paths`` (see ``conversation_paths``).

    A node is named by its smallest conversation and its depth. Equal conversations share all nodes, a
    conversation without turns is a member of the root alone, and no conversations give no nodes.
    """
    spark = paths.sparkSession
    cut = stored(_in_stretches(stored(paths)))
    stretches = _peeled(cut, scratch_path(spark, "trie"))
    if stretches is None:
        return spark.createDataFrame([], NODE_COLUMNS)
    names = stretches.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    named = stretches.join(names, "parent", "left").join(_ends(cut), "node", "left")
    inner = F.col("at") < F.col("depth")
    return (named.withColumn("at", F.explode(F.sequence("top", "depth")))
            .select("conv_id", F.col("at").cast("long").alias("depth"),
                    F.when(F.col("at") == 0, None).when(F.col("at") == F.col("top"), F.col("above"))
                    .otherwise(F.col("conv_id")).alias("parent_conv_id"), "n_convs",
                    F.when(inner, 1).otherwise(F.col("n_children")).cast("long").alias("n_children"), "n_leaves",
                    (F.col("saved_tokens") + _saved(F.col("at"))).alias("saved_tokens"),
                    F.when(inner, _NO_ENDS).otherwise(F.coalesce("ends_sha256", F.lit(_NO_ENDS))).alias("ends_sha256")))
