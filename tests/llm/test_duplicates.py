import random

from tidemark.llm import components, near_duplicates
from tidemark.llm.near_duplicates import near_duplicate_groups
from tidemark.llm.substring_dedup import remove_repeated_passages

SCHEMA = "doc_id long, text string, n_words string"  # the last column clashes with a result's name


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)


def without_repeats(rows, width):
    owner = {}
    for doc_id, text in sorted(rows):
        words = (text or "").split()
        for i in range(len(words) - width + 1):
            owner.setdefault(tuple(words[i:i + width]), doc_id)
    out = {}
    for doc_id, text in rows:
        words, gone = (text or "").split(), set()
        for i in range(len(words) - width + 1):
            if owner[tuple(words[i:i + width])] < doc_id:
                gone.update(range(i, i + width))
        out[doc_id] = len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)
    return out


def test_repeated_passages_equal_brute_force(spark):
    rng = random.Random(3)
    passages = [" ".join(rng.choice("abcdefgh") for _ in range(rng.randint(3, 40))) for _ in range(12)]
    rows = [(i, rng.choice([" ", "\n", "  "]).join(rng.choice(passages) for _ in range(rng.randint(0, 6)))) for i in range(80)]
    rows += [(900, None), (901, ""), (902, "a " * 60), (903, "é\tz " * 9)]
    got = {r.doc_id: (r.n_words, r.n_removed, " ".join((r.text or "").split()))
           for r in remove_repeated_passages(frame(spark, rows), 6, 20).collect()}
    assert got == without_repeats(rows, 6)


def near_groups(rows, percent=75):
    sets = {}
    for doc_id, text in rows:
        words = (text or "").lower().split()
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {d: (len(s), find(d), find(d) == d) for d, s in sets.items()}


def test_near_duplicate_groups_equal_brute_force(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(3000)]
    base = [rng.choice(vocabulary) for _ in range(200)]

    def edited(n):
        words = list(base)
        for _ in range(n):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        return " ".join(words)

    rows = [(i, edited(rng.randint(0, 5))) for i in range(60)]
    rows += [(100 + i, " ".join(rng.choice(vocabulary) for _ in range(rng.randint(0, 9)))) for i in range(20)]
    rows += [(300, None), (301, ""), (302, "A b"), (303, "a  B"), (304, " ".join(base)), (305, " ".join(base))]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(frame(spark, rows)).collect()}
    assert got == near_groups(rows)


def test_nodes_too_large_to_compare_lose_few_links(spark, monkeypatch):
    """Pages of one made-up template that are just not alike enough, with a near copy of every fourth."""
    monkeypatch.setattr(near_duplicates, "_NODE", 60)
    monkeypatch.setattr(near_duplicates, "_CHUNK", 50)
    rng, rows = random.Random(9), []
    template = [f"t{i}" for i in range(170)]
    for i in range(400):
        own = [f"p{i}x{j}" for j in range(40)]
        rows.append((i, " ".join(template + own)))
        if i % 4 == 0:
            own[rng.randrange(40)] = "changed"
            rows.append((1000 + i, " ".join(template + own)))
    expected = near_groups(rows)
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(frame(spark, rows)).collect()}
    linked = [d for d, (_, root, _) in expected.items() if root != d]
    assert len(linked) == 100
    assert sum(got[d] == expected[d][1] for d in linked) >= 95
    assert all(got[d] in (d, expected[d][1]) for d in got)


def test_empty_tables(spark):
    assert remove_repeated_passages(frame(spark, [])).count() == 0
    assert near_duplicate_groups(frame(spark, [])).count() == 0


def test_texts_that_are_not_wanted_are_left_out_before_any_shuffle(spark, monkeypatch):
    texts, wanted = spark.range(100).selectExpr("id AS doc_id", "CAST(id AS STRING) AS text"), spark.createDataFrame([(3,), (8,), (200,)], "doc_id long")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for keys in (near_duplicates._KEYS, 2):  # with two keys, most other ids share one
            monkeypatch.setattr(near_duplicates, "_KEYS", keys)
            found = near_duplicates._rows_of(texts, wanted)
            assert sorted(map(tuple, found.collect())) == [(3, "3"), (8, "8")]
        plan = found._jdf.queryExecution().sparkPlan().toString()
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" in plan[plan.index("SortMergeJoin"):]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_components_end_as_soon_as_every_document_hangs_on_its_root(spark, monkeypatch):
    steps = []
    monkeypatch.setattr(components, "stored", lambda df, keep=components.stored: steps.append(1) or keep(df))

    def roots(*links):
        steps.clear()
        return dict(map(tuple, components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()))

    assert roots((1, 2), (3, 1), (7, 9)) == {1: 1, 2: 1, 3: 1, 7: 7, 9: 7} and len(steps) == 1
    assert roots(*((i, i + 1) for i in range(20))) == {i: 0 for i in range(21)}
