"""Log-probabilities of whole texts under a log-bilinear neural language model.

The most frequent words have vectors of their own, as many as the caller allows. Rarer words share those of
their ending, which says much about language and part of speech; within its ending, such a word has its smoothed
share of the corpus. The model predicts a word from the two before it: the inner product of a context vector and
the word's vector, plus a bias. It is trained by noise-contrastive estimation. Tasks each learn from their part of
the corpus, and the mean of what they learned about a word is kept.

Words of similar frequency form classes, which have vectors too. A word's probability is that of its class after
the context, times its own within the class. Both are normalised exactly, over all classes and all words of one.

Counts of all words, however many there are, stay distributed. Tasks know those of the frequent words; the rest of a text's words are
joined with the counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .store import stored
from .words import slices, split_words

_ENDINGS = 48  # ids 1 to 48 are endings and 0 is the end of a text; words with vectors of their own follow
_LEAST_COUNT = 50  # of words with vectors of their own
_CLASSES = 64
_SIZE = 16  # of the vectors; the last number is a word's bias
_NOISE = 25  # noise words for each real one
_FREQUENT, _DRAWN = 32, 32  # noise takes the most frequent words one by one; drawn ones stand for the rest
_END = 1  # stands for the end of a text among word hashes
_SMOOTH = 0.1
_HEAD = 300_000  # frequent words whose counts every task holds
_BLOCKS = 64
_WORDS_HELD = 2_000_000
_SCORES_HELD = 1 << 17  # at once, so that they stay in a processor's cache


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes and endings of the texts, the end included, and where each text begins."""
    words = split_words(texts, lower=True)
    last = words.data[words.ends - 1].astype(np.int64)
    before = np.where(words.ends - words.starts > 1, words.data[np.maximum(words.ends - 2, 0)], 0)
    ending = 1 + (last * 31 + before * 7) % _ENDINGS
    at = words.offsets[1:]
    return (np.insert(words.hashes().view(np.int64), at, _END), np.insert(ending, at, 0),
            words.offsets + np.arange(len(words.offsets)))


def _lookup(keys: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``keys`` in a sorted table, and which of them are there."""
    order = np.argsort(keys)  # in ascending order, neighbours share most of their way through the table
    at = np.empty(len(keys), np.int64)
    at[order] = np.minimum(np.searchsorted(table, keys[order]), len(table) - 1)
    return at, table[at] == keys


def _sum_words(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Each word once, with its ending and the sum of its counts."""
    word, ending, n = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(word)
    word = word[order]
    first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]])) if len(word) else order
    return word[first], ending[order][first], np.add.reduceat(n[order], first) if len(word) else n


def _count_words(batches):
    def rows(held):
        word, ending, n = _sum_words(held)
        return pa.RecordBatch.from_arrays([pa.array(word), pa.array(ending.astype(np.int32)), pa.array(n)], ["word", "ending", "n"])

    held, size = [], 0
    for batch in slices(batches):
        hashes, ending, _ = _tokens(batch.column("text"))
        held.append(_sum_words([(hashes, ending, np.ones(len(hashes), np.int64))]))
        size += len(held[-1][0])
        if size > _WORDS_HELD:
            yield rows(held)
            held, size = [], 0
    if held:
        yield rows(held)


def _ids_of(hashes: np.ndarray, ending: np.ndarray, own: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    at, there = _lookup(hashes, own[0])
    return np.where(there, own[1][at], ending)


def _contexts(ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids one and two before each token; the end of a text stands before its start."""
    one, two = np.roll(ids, 1), np.roll(ids, 2)
    one[offsets[:-1]] = two[offsets[:-1]] = 0
    two[np.minimum(offsets[:-1] + 1, offsets[1:] - 1)] = 0
    return one, two


def _hidden(vectors: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    hidden = vectors[1].take(one, 0)
    hidden += vectors[2].take(two, 0)
    hidden[:, -1] = 1
    return hidden


def _climb(vectors: np.ndarray, squares: np.ndarray, ids: np.ndarray, gradient: np.ndarray, rate: float) -> None:
    """Add each id's summed gradient to its vector, in steps that shrink as its gradients add up."""
    order = np.argsort(ids)
    ids = ids[order]
    first = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
    ids, gradient = ids[first], np.add.reduceat(gradient.take(order, 0), first)
    sums = squares[ids] + (gradient * gradient).mean(1)
    squares[ids] = sums
    gradient *= rate
    gradient /= np.sqrt(sums + 1e-6)[:, None]
    gradient += vectors.take(ids, 0)
    vectors[ids] = gradient


def start_vectors(share: np.ndarray) -> np.ndarray:
    """Vectors as predicted words, as last words and as those before them, which at first predict ``share``."""
    vectors = np.random.default_rng(7).normal(0, 0.1, (3, len(share), _SIZE)).astype(np.float32)
    vectors[0] = 0
    vectors[0, :, -1] = np.log(share)
    return vectors


def word_classes(share: np.ndarray) -> np.ndarray:
    """The class of each word: neighbours by frequency, few frequent words or many rare ones in each."""
    order = np.argsort(-share, kind="stable")
    sums = np.cumsum(np.sqrt(share[order], dtype=np.float64))
    group = np.empty(len(share), np.int64)
    group[order] = np.minimum(sums / sums[-1] * _CLASSES, _CLASSES - 1)
    return np.unique(group, return_inverse=True)[1]


def learn(vectors: np.ndarray, squares: np.ndarray, share: np.ndarray, group: np.ndarray, one: np.ndarray, two: np.ndarray,
          word: np.ndarray, some: tuple[np.ndarray, np.ndarray], rate: float = 0.1) -> None:
    """One step of noise-contrastive estimation on tokens ``word`` after ``one`` and ``two``, and on their classes.

    The vectors and shares of the classes follow those of the words. ``some`` words, each with the share of the noise
    that it stands for, serve all tokens; so do all classes.
    """
    hidden, n = _hidden(vectors, one, two), len(group)
    noise, mass = np.concatenate([some[0], np.arange(n, len(share))]), np.concatenate([some[1], share[n:]])
    others = vectors[0].take(noise, 0)
    false = hidden @ others.T
    np.exp(np.subtract(np.log(_NOISE * share[noise]), false, out=false), out=false)
    false += 1
    np.divide(-_NOISE * mass, false, out=false)
    back, ids, gradient = false @ others, [noise], [false.T @ hidden]
    for real in (word, n + group[word]):
        target = vectors[0].take(real, 0)
        unsure = 1 / (1 + np.exp(np.einsum("ij,ij->i", hidden, target) - np.log(_NOISE * share[real])))[:, None]
        back += unsure * target
        ids.append(real)
        gradient.append(unsure * hidden)
    back[:, -1] = 0
    _climb(vectors[0], squares[0], np.concatenate(ids), np.concatenate(gradient), rate)
    _climb(vectors[1], squares[1], one, back, rate)
    _climb(vectors[2], squares[2], two, back, rate)


def stand_ins(share: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The frequent words, and those at ``places`` (0 to 1) among the rest, with the shares they stand for."""
    frequent = np.argsort(-share, kind="stable")[:_FREQUENT]
    rest = share.astype(np.float64)
    rest[frequent] = 0
    sums = np.cumsum(rest)
    if sums[-1] == 0:
        return frequent, share[frequent]
    drawn = np.searchsorted(sums, places * sums[-1], "right")
    return np.concatenate([frequent, drawn]), np.concatenate([share[frequent], np.full(len(drawn), sums[-1] / len(drawn))]).astype(np.float32)


def _train(shared, step: int = 1024):
    def run(batches):
        own, share, group = shared.value
        n = len(group)
        start = start_vectors(share)
        vectors, squares = start.copy(), np.zeros(start.shape[:2], np.float32)
        seen, random = np.zeros(len(share), np.int64), np.random.default_rng(7)
        for batch in slices(batches):
            hashes, ending, offsets = _tokens(batch.column("text"))
            ids = _ids_of(hashes, ending, own)
            one, two = _contexts(ids, offsets)
            seen += np.bincount(ids, minlength=len(seen)) + np.bincount(n + group[ids], minlength=len(seen))
            parts = np.array_split(random.permutation(len(ids)), -(-len(ids) // step))
            words, mass = stand_ins(share[:n], random.random(_DRAWN * len(parts)))
            often = min(_FREQUENT, n)
            for part, drawn in zip(parts, words[often:].reshape(len(parts), -1)):
                some = np.concatenate([words[:often], drawn]), np.concatenate([mass[:often], mass[often:][:len(drawn)] * len(parts)])
                learn(vectors, squares, share, group, one[part], two[part], ids[part], some)
        if seen.any():
            change = np.array_split((vectors - start).astype(np.float16), _BLOCKS, axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(_BLOCKS)), pa.array([x.tobytes() for x in change], pa.binary()),
                 pa.array([x.tobytes() for x in np.array_split(seen, _BLOCKS)], pa.binary())], ["block", "change", "seen"])
    return run


def _mean_change(batches):
    """Mean of the tasks' changes, by how often each task saw a word."""
    total: dict[int, list[np.ndarray]] = {}
    for batch in batches:
        for block, change, seen in zip(*(batch.column(c).to_pylist() for c in ("block", "change", "seen"))):
            seen = np.frombuffer(seen, np.int64)
            change = np.frombuffer(change, np.float16).reshape(3, len(seen), _SIZE) * seen[:, None].astype(np.float32)
            had = total.setdefault(block, [np.zeros_like(change), np.zeros_like(seen)])
            had[0] += change
            had[1] += seen
    if total:
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total)), pa.array([(c / np.maximum(n, 1)[:, None]).astype(np.float32).tobytes() for c, n in total.values()], pa.binary())],
            ["block", "change"])


def _log_share(hidden: np.ndarray, vectors: np.ndarray, place: np.ndarray | int) -> np.ndarray:
    """Logarithm of the probability of the vector at ``place`` among all ``vectors``."""
    scores = hidden @ vectors.T
    scores -= scores.max(1, keepdims=True)
    own = scores[np.arange(len(scores)), place]
    return own - np.log(np.exp(scores, out=scores).sum(1))


@dataclass
class Scorer:
    own: tuple[np.ndarray, np.ndarray]
    head: tuple[np.ndarray, np.ndarray]
    ending_total: np.ndarray  # log10 of each ending's smoothed size
    vectors: np.ndarray
    group: np.ndarray

    def __post_init__(self):
        order = np.argsort(self.group, kind="stable")
        self.bounds = np.searchsorted(self.group[order], np.arange(self.group.max() + 2))
        self.place = np.empty(len(order), np.int64)
        self.place[order] = np.arange(len(order)) - self.bounds[self.group[order]]
        self.members = self.vectors[0][order]

    def model(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Log10-probability of each id after the two before it."""
        one, two = _contexts(ids, offsets)
        out, group = np.empty(len(ids)), self.group[ids]
        order = np.argsort(group, kind="stable")
        cuts = np.searchsorted(group[order], np.arange(len(self.bounds)))
        for c in np.flatnonzero(np.diff(cuts)):
            step = max(64, _SCORES_HELD // max(len(self.bounds), self.bounds[c + 1] - self.bounds[c]))
            for a in range(cuts[c], cuts[c + 1], step):
                part = order[a:min(a + step, cuts[c + 1])]
                hidden = _hidden(self.vectors, one[part], two[part])
                out[part] = _log_share(hidden, self.vectors[0][len(self.group):], c)
                if self.bounds[c + 1] - self.bounds[c] > 1:
                    out[part] += _log_share(hidden, self.members[self.bounds[c]:self.bounds[c + 1]], self.place[ids[part]])
        return out / np.log(10)

    def __call__(self, batches):
        for batch in slices(batches):
            hashes, ending, offsets = _tokens(batch.column("text"))
            ids = _ids_of(hashes, ending, self.own)
            add = lambda values: np.add.reduceat(values, offsets[:-1])
            at, there = _lookup(hashes, self.head[0])
            logs = np.where(there, np.log10(self.head[1][at] + _SMOOTH), 0)
            shared = (ids > 0) & (ids <= _ENDINGS)
            model = self.model(ids, offsets) - np.where(shared, self.ending_total[np.where(shared, ids, 0)], 0)
            rare = np.concatenate([[0], np.cumsum(~there)])[offsets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(np.diff(offsets)), pa.array(add(there.astype(np.int64))),
                 pa.array(add(logs)), pa.array(add(model + np.where(shared, logs, 0))),
                 pa.ListArray.from_arrays(pa.array(rare.astype(np.int32)), pa.array(hashes[~there]))],
                ["doc_id", "held_out", "n_tokens", "n_known", "logs", "model", "rare"])


def _most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The words above the lowest count that at most ``most`` words reach, to within a hundredth of that count."""
    level = F.floor(F.log2("n") * 64)
    least, held = 1 << 12, 0
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        held += row["count"]
        if held > most:
            break
        least = row.level
    return counts.where(level >= least)


def score_texts(docs: DataFrame, held_out: Column, most_words: int = 32_768) -> DataFrame:
    """Score every text under a model of those where the boolean column ``held_out`` is false.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``. Tokens are the words,
    A to Z in lower case, and one end. ``base_score`` takes each token for itself, by its smoothed count;
    ``score`` is the model's log10-probability of the text. A null text is empty, which is its end alone.
    At most ``most_words`` words, the most frequent, have vectors of their own (200 bytes each, in every task). All
    words are counted, learned from and scored, whatever that number is.
    Ids should be unique; rows that share one are scored one by one.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), held_out.alias("held_out"))
    seen = texts.where("NOT held_out").select("text")
    counts = stored(seen.mapInArrow(_count_words, "word long, ending int, n long").groupBy("word", "ending").agg(F.sum("n").alias("n")))
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("words")).first()
    head = _most_frequent(counts, max(_HEAD, most_words + 1)).toPandas().sort_values(["n", "word"], ascending=[False, True])
    rest = head[(head["word"] != _END) & (head["n"] >= _LEAST_COUNT)][:most_words]
    own = np.append(rest["word"].to_numpy(np.int64), _END), np.append(np.arange(len(rest)) + _ENDINGS + 1, 0)
    order = np.argsort(own[0])
    own = own[0][order], own[1][order]
    sizes = counts.groupBy("ending").agg((F.sum("n") + _SMOOTH * F.count(F.lit(1))).alias("size")).toPandas()
    size = np.full(_ENDINGS + 1, _SMOOTH)
    size[sizes["ending"]] += sizes["size"]
    size -= np.bincount(rest["ending"], rest["n"] + _SMOOTH, len(size))
    size = np.maximum(size, _SMOOTH)
    words = np.concatenate([size, rest["n"]])
    words /= words.sum()
    group = word_classes(words)
    share = np.concatenate([words, np.bincount(group, words)]).astype(np.float32)

    vectors = start_vectors(share)
    places = np.array_split(np.arange(len(share)), _BLOCKS)
    learned = seen.mapInArrow(_train(spark.sparkContext.broadcast((own, share, group))), "block long, change binary, seen binary")
    for block, change in learned.repartition("block").mapInArrow(_mean_change, "block long, change binary").toLocalIterator():
        vectors[:, places[block]] += np.frombuffer(change, np.float32).reshape(3, -1, _SIZE)

    head = head.sort_values("word") if len(head) else head.reindex([0]).fillna(0)
    scorer = Scorer(own, (head["word"].to_numpy(np.int64), head["n"].to_numpy(np.int64)), np.log10(size), vectors, group)
    shared_scorer = spark.sparkContext.broadcast(scorer)
    scored = stored(texts.mapInArrow(
        lambda batches: shared_scorer.value(batches),
        "doc_id long, held_out boolean, n_tokens long, n_known long, logs double, model double, rare array<long>")
        .withColumn("row", F.monotonically_increasing_id()))
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left")
            .groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + _SMOOTH)).alias("rare_logs"), F.count("n").alias("rare_known")))
    logs = F.coalesce("rare_logs", F.lit(0.0))
    everything = float(np.log10(total.tokens + _SMOOTH * (total.words + 1)))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total.tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + logs - F.col("n_tokens") * everything).alias("base_score"), (F.col("model") + logs).alias("score"))
