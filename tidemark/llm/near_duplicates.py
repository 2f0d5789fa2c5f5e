"""Groups of near-duplicate documents, found by a chosen-path similarity join.

A document is its set of distinct five-word shingles. Independent trees branch the documents by minwise
tokens of these sets: similar sets mostly take the same branch. Small nodes compare all their documents;
larger ones branch on, three ways by two tokens each: at the threshold, enough pairs stay together on one
of the ways that depth costs little recall, while less similar documents part quickly.
Candidate links are then confirmed on the full sets.

Documents with equal sets count once. Each document is first linked with one that leads most of its nodes,
so near copies are connected early and their nodes need no further comparing, however large the group. What
is left to compare are documents that are not connected yet. A node looks at their minwise tokens first,
then at the full sets of those that could be linked, and returns only links that connect something new: rows
grow with the documents, not with their pairs.

Documents that are alike on average, such as pages filled in from one template, take the same branches and
would only be copied from level to level. A large node compares each of these with all others and takes it out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .store import stored
from .words import mix, slices, split_words, window_hash, word_sums

_TOKENS = 96  # minwise tokens per document: the first _TREES open a tree each, the others branch. One byte of each is kept
_TREES = 10
_FACTORS = mix(np.arange(1000, 1000 + _TOKENS, dtype=np.uint64)) | np.uint64(1)
_NODE = 2000  # unconnected documents that a node compares exhaustively
_CHUNK = 500
_CHUNK_SHINGLES = 200_000  # of full sets that are compared with others at once
_PIVOTS = 8  # documents that a larger node first compares with all others
_KEYS = 1 << 20  # hashes of wanted ids that are sent to where texts are read, at most
_ALIKE = 0.5  # mean share of tokens in common with the pivots from which on a document is taken out


def _shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text in one array, and how many each has."""
    words = split_words(texts, lower=True)
    hashes = words.hashes()
    sums, sizes = word_sums(hashes), np.diff(words.offsets)
    sets = []
    for a, n in zip(words.offsets[:-1], sizes):
        at = np.arange(a, a + max(1, n - width + 1)) if n else np.zeros(0, np.int64)
        own = np.sort(window_hash(sums, at, np.minimum(at + width, a + n)))
        sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own)
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.array([len(s) for s in sets], np.int64)


def _signatures(width: int):
    def run(batches):
        for batch in slices(batches):
            shingles, sizes = _shingles(batch.column("text"), width)
            full = np.flatnonzero(sizes)
            opening, tokens = np.zeros((len(sizes), _TREES), np.uint32), np.zeros((len(sizes), _TOKENS), np.uint8)
            one, two = np.zeros(len(sizes), np.uint64), np.zeros(len(sizes), np.uint64)
            if len(full):
                at = (np.cumsum(sizes) - sizes)[full]
                one[full] = np.add.reduceat(mix(shingles), at)
                two[full] = np.add.reduceat(mix(shingles ^ np.uint64(0xA5A5A5A5)), at)
                for j, factor in enumerate(_FACTORS):
                    least = np.minimum.reduceat(shingles * factor, at)
                    tokens[full, j] = mix(least)
                    if j < _TREES:
                        opening[full, j] = least >> np.uint64(32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), pa.array(one.view(np.int64)), pa.array(two.view(np.int64)),
                 *[pa.array([t.tobytes() for t in part], pa.binary()) for part in (opening, tokens)]],
                ["doc_id", "n_shingles", "set_a", "set_b", "opening", "tokens"])
    return run


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    """One row of numbers for each binary value."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _children(node: np.ndarray, taken: np.ndarray, docs: pa.Array) -> pa.RecordBatch:
    """One row for each branch that a document takes."""
    child = mix(node * np.uint64(31) + mix(taken + np.uint64(1)) + np.arange(taken.shape[1], dtype=np.uint64))
    return pa.RecordBatch.from_arrays(
        [pa.array(child.view(np.int64).ravel()), docs.take(pa.array(np.repeat(np.arange(len(docs)), taken.shape[1])))], ["node", "doc_id"])


def _open_trees(batches):
    for batch in batches:
        if batch.num_rows:
            yield _children(np.zeros((batch.num_rows, 1), np.uint64), _matrix(batch.column("opening"), np.uint32).astype(np.uint64),
                            batch.column("doc_id"))


def _branch(batches):
    """Three ways on from each node, by two tokens each."""
    for batch in batches:
        if batch.num_rows:
            tokens = _matrix(batch.column("tokens"), np.uint8)
            node = np.asarray(batch.column("node")).view(np.uint64)[:, None]
            picks = mix(node * np.uint64(8) + np.arange(6, dtype=np.uint64)) % np.uint64(_TOKENS - _TREES)
            picks = np.take_along_axis(tokens, _TREES + picks.astype(np.int64), 1).astype(np.uint64)
            yield _children(node, picks[:, ::2] << np.uint64(8) | picks[:, 1::2], batch.column("doc_id"))


def _rate(batches):
    """Each document's mean share of tokens in common with its node's pivots, and its nearest pivot outside its group."""
    for batch in batches:
        rows = batch.select(["node", "doc_id", "label"]).to_pydict()
        tokens, means, nearest, share = _matrix(batch.column("tokens"), np.uint8), [], [], []
        for own, doc, label, pivots in zip(tokens, rows["doc_id"], rows["label"], batch.column("pivots").to_pylist()):
            pivots = [p for p in pivots if p["doc_id"] != doc]
            common = [(np.frombuffer(p["tokens"], np.uint8) == own).mean() for p in pivots]
            best = max(((c, p["doc_id"]) for c, p in zip(common, pivots) if p["label"] != label), default=(0.0, doc))
            means.append(np.mean(common) if common else 0.0)
            share.append(best[0])
            nearest.append(best[1])
        yield pa.RecordBatch.from_pydict({"node": rows["node"], "doc_id": rows["doc_id"], "alike": pa.array(means, pa.float64()),
                                          "pivot": pa.array(nearest, pa.int64()), "share": pa.array(share, pa.float64())})


def _compare_tokens(least: float):
    """Documents of each node that may be linked with one they are not connected to yet."""
    def arrays(members):
        return (*(np.array([m[c] for m in members]) for c in ("doc_id", "label")),
                np.frombuffer(b"".join(m["tokens"] for m in members), np.uint8).reshape(len(members), -1))

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                few, members = (arrays(batch.column(c)[i].as_py()) for c in ("few", "members"))
                left, right = np.zeros(len(few[0]), bool), np.zeros(len(members[0]), bool)
                for j, (label, tokens) in enumerate(zip(*few[1:])):
                    alike = (members[1] != label) & ((members[2] == tokens).mean(1) >= least)
                    left[j] = alike.any()
                    right |= alike
                found = np.union1d(few[0][left], members[0][right])
                if len(found):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), batch.column("node")[i].as_py())), pa.array(found)],
                                                     ["node", "doc_id"])
    return run


def _compare_sets(percent: int):
    """Links between ``few`` and ``members`` by their full sets, without those between documents already connected."""
    def arrays(members):
        sets = [np.frombuffer(m["shingles"], np.uint64) for m in members]
        return (*(np.array([m[c] for m in members]) for c in ("doc_id", "label")), sets, np.array([len(s) for s in sets]))

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                (ids, labels, sets, _), (others, other_labels, other_sets, sizes) = (
                    arrays(batch.column(c)[i].as_py()) for c in ("few", "members"))
                known, codes = np.unique(np.concatenate(other_sets), return_inverse=True)
                starts, present = np.cumsum(sizes) - sizes, np.zeros(len(known), bool)
                pairs = []
                for j, own in enumerate(sets):
                    if (other_labels == labels[j]).all():
                        continue
                    at = np.minimum(np.searchsorted(known, own), len(known) - 1)
                    at = at[known[at] == own]
                    present[at] = True
                    common = np.add.reduceat(present[codes], starts, dtype=np.int64)
                    present[at] = False
                    linked = (other_labels != labels[j]) & (100 * common >= percent * (len(own) + sizes - common))
                    joined, first = np.unique(other_labels[linked], return_index=True)
                    pairs += [(ids[j], other) for other in others[linked][first]]
                    other_labels[np.isin(other_labels, joined)] = labels[j]
                    labels[np.isin(labels, joined)] = labels[j]
                if pairs:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.array(pairs, np.int64).T], ["a", "b"])
    return run


def _shared_nodes(rows: DataFrame) -> DataFrame:
    """Rows of nodes with at least two documents, with the node's size and first document."""
    rows = stored(rows)
    sizes = rows.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("lead")).where("n > 1")
    return stored(rows.join(sizes, "node"))


def _rated(rows: DataFrame, signatures: DataFrame) -> DataFrame:
    """``rows`` of large nodes with what ``_rate`` finds. Pivots are a few arbitrary documents of each node."""
    picks = [F.min_by(F.struct("doc_id", "label"), F.xxhash64("doc_id", "node", F.lit(i))) for i in range(_PIVOTS)]
    pivots = (rows.groupBy("node").agg(F.array_distinct(F.array(*picks)).alias("p")).select("node", F.inline("p"))
              .join(signatures, "doc_id").groupBy("node").agg(F.collect_list(F.struct("doc_id", "label", "tokens")).alias("pivots")))
    found = rows.join(signatures, "doc_id").join(pivots, "node").select("node", "doc_id", "label", "tokens", "pivots").mapInArrow(
        _rate, "node long, doc_id long, alike double, pivot long, share double")
    return stored(found)


def _labelled(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Rows of nodes whose documents are not all connected.

    ``label`` is a document's connected group, ``main`` the node's largest one and ``others`` the number of
    documents outside it. Two documents of the largest group need no comparing, so one is always among the others.
    """
    rows = rows.join(roots, "doc_id", "left").select("node", "doc_id", F.coalesce("root", "doc_id").alias("label"))
    labels = rows.groupBy("node", "label").agg(F.count(F.lit(1)).alias("n"))
    mixed = (labels.groupBy("node").agg(F.max_by("label", "n").alias("main"), F.sum("n").alias("n"), (F.sum("n") - F.max("n")).alias("others"))
             .where("others > 0"))
    return stored(rows.join(mixed, "node"))


def _chunks(parts: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.greatest(F.lit(1), F.ceil(parts))).alias("chunk")


def _candidates(few: DataFrame, members: DataFrame, signatures: DataFrame, least: float) -> DataFrame:
    """Documents of each node that may be linked, comparing those in ``few`` with all ``members`` of it."""
    member = F.collect_list(F.struct("doc_id", "label", "tokens"))
    few = few.join(signatures, "doc_id").groupBy("node", _chunks(F.col("others") / _NODE)).agg(member.alias("few")).drop("chunk")
    return stored(members.join(signatures, "doc_id").groupBy("node", _chunks(F.col("n") / _CHUNK)).agg(member.alias("members")).join(few, "node")
                  .select("node", "few", "members").mapInArrow(_compare_tokens(least), "node long, doc_id long").distinct())


def _connect(rows: DataFrame, links: DataFrame, confirmed, signatures: DataFrame, sets, percent: int, least: float) -> DataFrame:
    """Roots of all connected documents, following the trees down until every node is compared."""
    def joined(new: DataFrame) -> DataFrame:
        # Known groups enter as one link per document, so few steps are left.
        return connected_components(roots.select(F.col("doc_id").alias("a"), F.col("root").alias("b")).unionByName(new))

    roots, found = connected_components(links), []
    signatures = signatures.select("doc_id", "n_shingles", "tokens")
    while True:
        rows = _labelled(rows, roots)
        ready = rows.where(F.col("others") <= _NODE)
        found.append(_candidates(ready.where("label != main"), ready, signatures, least))
        many = rows.where(F.col("others") > _NODE)
        if many.isEmpty():
            break
        rated = _rated(many, signatures)
        new = confirmed(rated.where((F.col("share") >= least + 0.13) & (F.col("pivot") != F.col("doc_id")))
                        .select(F.col("pivot").alias("a"), F.col("doc_id").alias("b")).distinct())
        if not new.isEmpty():
            roots = joined(new)
            many = _labelled(many.select("node", "doc_id"), roots)
        # One group's documents need no comparing among each other, so the largest group's branch on for the rest.
        out = stored(many.where("label != main").join(rated.where(F.col("alike") >= _ALIKE).select("node", "doc_id"), ["node", "doc_id"]))
        found.append(_candidates(out, many.join(out.select("node").distinct(), "node", "left_semi"), signatures, least))
        rows = _shared_nodes(many.join(out, ["node", "doc_id"], "left_anti").join(signatures, "doc_id")
                             .select("node", "doc_id", "tokens").mapInArrow(_branch, "node long, doc_id long"))
    alike = found[0]
    for more in found[1:]:
        alike = alike.unionByName(more)
    alike = _labelled(alike, roots)
    sizes = alike.join(signatures, "doc_id").groupBy("node").agg((F.sum("n_shingles") / _CHUNK_SHINGLES).alias("parts"))
    full = alike.join(sizes, "node").join(stored(sets(alike.select("doc_id").distinct())), "doc_id")
    member = F.collect_list(F.struct("doc_id", "label", "shingles"))
    few, members = (part.groupBy("node", _chunks(F.col("parts"))).agg(member.alias(name)).drop("chunk")
                    for part, name in ((full.where("label != main"), "few"), (full, "members")))
    new = stored(few.join(members, "node").select("few", "members").mapInArrow(_compare_sets(percent), "a long, b long"))
    return roots if new.isEmpty() else joined(new)


def _rows_of(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows of ``texts`` with a ``doc_id`` in ``wanted``. Most others are left out where they are read, so their texts are not shuffled."""
    key = F.pmod(F.xxhash64("doc_id"), F.lit(_KEYS)).cast("int")
    keys = F.broadcast(wanted.select(key.alias("key")).distinct())
    return texts.withColumn("key", key).join(keys, "key", "left_semi").drop("key").join(wanted, "doc_id", "left_semi")


def _full_sets(width: int):
    def run(batches):
        for batch in slices(batches):
            shingles, sizes = _shingles(batch.column("text"), width)
            ends = np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([shingles[a:b].tobytes() for a, b in zip(ends - sizes, ends)], pa.binary())],
                ["doc_id", "shingles"])
    return run


def _confirm(percent: int):
    """Links between documents and the one before them that ``leads``, by their full sets."""
    def run(batches):
        lead, first = None, None
        for batch in batches:
            pairs = []
            for a, doc, leads, shingles in zip(*(batch.column(c) for c in ("a", "doc_id", "leads", "shingles"))):
                own = np.frombuffer(shingles.as_buffer(), np.uint64)
                if leads.as_py():
                    lead, first = a.as_py(), own.copy()
                    continue
                both = np.sort(np.concatenate([first, own]))
                common = int((both[1:] == both[:-1]).sum())
                if 100 * common >= percent * (len(both) - common):
                    pairs.append((lead, doc.as_py()))
            if pairs:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.array(pairs, np.int64).T], ["a", "b"])
    return run


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every document.

    Two documents are linked when their shingle sets share at least ``percent`` of their union, and
    ``component_id`` is the smallest id reachable over links. A text shorter than a shingle is one
    shingle; a null or empty text has none and is linked with nothing. Rows without an id are dropped;
    ids are expected to be unique.
    """
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    every = stored(texts.mapInArrow(
        _signatures(width), "doc_id long, n_shingles long, set_a long, set_b long, opening binary, tokens binary"))
    same = ["set_a", "set_b", "n_shingles"]
    firsts = stored(every.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first_doc")))
    unique = stored(every.join(firsts.select(F.col("first_doc").alias("doc_id")), "doc_id", "left_semi")
                    .select("doc_id", "n_shingles", "opening", "tokens"))

    def sets(needed: DataFrame) -> DataFrame:
        return _rows_of(texts, needed).mapInArrow(_full_sets(width), "doc_id long, shingles binary")

    def confirmed(pairs: DataFrame) -> DataFrame:
        """Those of ``pairs`` that are linked. The set of ``a`` goes once to each chunk of the documents paired with it."""
        pairs = stored(pairs)
        parts = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / _CHUNK).alias("parts"))
        others = pairs.join(parts, "a").select("a", F.pmod(F.xxhash64("b"), "parts").alias("chunk"), F.col("b").alias("doc_id"), F.lit(False).alias("leads"))
        leads = parts.select("a", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("chunk"),
                             F.col("a").alias("doc_id"), F.lit(True).alias("leads"))
        wanted = stored(others.unionByName(leads))
        return stored(wanted.join(sets(wanted.select("doc_id").distinct()), "doc_id").repartition("a", "chunk")
                      .sortWithinPartitions("a", "chunk", F.desc("leads")).select("a", "doc_id", "leads", "shingles")
                      .mapInArrow(_confirm(percent), "a long, b long"))

    least = percent / 100 - 0.18  # four standard errors below the threshold
    rows = _shared_nodes(unique.select("doc_id", "opening").mapInArrow(_open_trees, "node long, doc_id long"))
    led = rows.where("lead != doc_id").groupBy("doc_id", "lead").agg(F.count(F.lit(1)).alias("times"))
    most = led.groupBy("doc_id").agg(F.max(F.struct("times", (-F.col("lead")).alias("least"))).alias("m")).where(F.col("m.times") >= _TREES * (least - 0.25))
    links = confirmed(most.select((-F.col("m.least")).alias("a"), F.col("doc_id").alias("b")))
    roots = _connect(rows, links, confirmed, unique, sets, percent, least)

    groups = firsts.join(roots.withColumnRenamed("doc_id", "first_doc"), "first_doc", "left")
    component = F.coalesce("root", "first_doc", "doc_id")
    return (every.select("doc_id", *same).join(groups, same, "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")))
