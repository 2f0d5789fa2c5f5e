import hashlib
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from tidemark.llm.conversation_trie import conversation_paths, conversation_trie, conversation_turns
from tidemark.llm.jobs import shared_beginnings

SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force(rows):
    """The trie from every prefix of every conversation, counted one by one."""
    turns = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(found)] for c, found in turns.items()}
    rebuilt = {}
    for c in turns:
        h = zlib.crc32(str(c).encode()) % 9
        rebuilt[c] = tuple(turns.get(c - c % 5, [])[:h] + turns[c][h:])
    members, ends = defaultdict(list), defaultdict(list)
    for c, path in rebuilt.items():
        ends[path].append(c)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(c)
    below = defaultdict(list)
    for node in members:
        for depth in range(len(node) + 1):
            below[node[:depth]].append(node)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    saved = {n: (len(m) - 1) * len(n[-1][1].encode()) if n else 0 for n, m in members.items()}
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), children[n], sum(not children[x] for x in below[n]),
                   sum(saved[x] for x in below[n]), hashlib.sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest())
                  for n, m in members.items())


def found(df):
    return sorted(tuple(-1 if x is None else x for x in r) for r in df.collect())


def test_equals_every_prefix_counted_one_by_one(spark, sf01, odd):
    for root in (sf01, odd):
        rows = [tuple(r) for r in spark.read.parquet(f"{root}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()]
        assert found(shared_beginnings(spark, root)) == brute_force(rows)


def test_copies_nulls_long_and_turnless_conversations(spark, workdir):
    # Chat turns made up for the test. Conversations 20 and 21 are long and differ in their last turn only.
    rows = [(c, t, "user", f"turn {t}") for c in range(10, 19) for t in range(6)]
    rows += [(c, t, "assistant", "x" * (t % 7) if t < 299 else str(c)) for c in (20, 21) for t in range(300)]
    rows += [(31, None, None, None), (32, 0, None, "é"), (32, 0, None, "é"), (40, 1, "", ""), (47, 0, "user", "a\U0001F600")]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("node", F.lit("clashing name")).withColumn("path", F.lit(1))
    df.write.parquet(f"{workdir}/conversations.parquet")
    assert found(shared_beginnings(spark, workdir)) == brute_force(rows)


def test_no_conversations_have_no_nodes(spark):
    turns = conversation_turns(spark.createDataFrame([(None, 1, "user", "lost")], SCHEMA))
    trie = conversation_trie(conversation_paths(turns, F.col("conv_id"), F.lit(0)))
    assert trie.count() == 0 and trie.columns[:2] == ["conv_id", "depth"]
