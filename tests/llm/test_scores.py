import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm import jobs
from tidemark.llm.decontamination import benchmark_matches
from tidemark.llm.host_rules import judge_documents
from tidemark.llm.language_model import Scorer, score_texts, start_vectors, word_classes
from tidemark.llm.url_filters import host_reputation, judge_urls, matching_rule, url_host, url_path


def accuracy(spark, scores, root, label):
    labels = jobs.read_corpus(spark, root, "labels").select("doc_id", label)
    return scores.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]


def test_classifiers_on_held_out_documents(spark, sf01):
    assert accuracy(spark, jobs.quality_scores(spark, sf01), sf01, "quality") > 0.95
    assert accuracy(spark, jobs.toxicity_scores(spark, sf01), sf01, "toxic") > 0.9


def test_base_score_counts_tokens(spark):
    rows = [(0, "a b A", False), (1, "b zz", True), (2, None, False), (3, "", True)]
    got = score_texts(spark.createDataFrame(rows, "doc_id long, text string, h boolean"), F.col("h")).collect()
    words = {d: [*(t or "").lower().split(), None] for d, t, _ in rows}
    counts = Counter(w for d, _, held in rows if not held for w in words[d])
    total, kinds = sum(counts.values()), len(counts)
    for r in got:
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in words[r.doc_id])
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0 and r.train_tokens == total
        assert (r.n_tokens, r.n_known) == (len(words[r.doc_id]), sum(counts[w] > 0 for w in words[r.doc_id]))


def test_probabilities_of_all_words_sum_to_one():
    share = 1 / np.arange(1, 3001)
    group = word_classes(share / share.sum())
    vectors = start_vectors(np.concatenate([share, np.bincount(group, share)]))
    vectors += np.random.default_rng(1).normal(0, 1, vectors.shape).astype(np.float32)
    none = np.zeros(0, np.int64)
    scorer = Scorer((none, none), (none, none), none, vectors, group)
    for before in ((5, 2999), (0, 70), (1234, 8)):
        texts = np.array([(*before, word) for word in range(3000)])
        logs = scorer.model(texts.ravel(), np.arange(0, 9001, 3)).reshape(-1, 3)[:, 2]
        assert math.isclose((10 ** logs).sum(), 1, rel_tol=1e-4)


def test_words_without_vectors_of_their_own_are_scored(spark):
    texts = [f"the word{i % 300} of day{i % 7}" for i in range(30_000)]
    docs = spark.createDataFrame([(i, t, i % 10 == 0) for i, t in enumerate(texts)], "doc_id long, text string, h boolean")
    few, all_words = (score_texts(docs, F.col("h"), n).where("held_out").agg(F.avg("score"), F.avg("base_score"), F.count("score")).first()
                      for n in (5, 1000))
    assert math.isclose(few[1], all_words[1]) and few[2] == all_words[2] == 3000
    assert few[0] > few[1] and all_words[0] > all_words[1] + 1


def test_words_of_one_ending_are_told_apart(spark):
    common = " ".join(f"common{i}" for i in range(90))
    texts = [common, "redab goes bluab stays"] * 3000 + [common] * 1000
    asked = ["redab goes bluab stays", "bluab goes redab stays"]
    docs = spark.createDataFrame([(i, t, i < 2) for i, t in enumerate(asked + texts)], "doc_id long, text string, h boolean")
    usual, exchanged = score_texts(docs.coalesce(1), F.col("h")).where("held_out").orderBy("doc_id").collect()
    assert math.isclose(usual.base_score, exchanged.base_score) and usual.score > exchanged.score + 0.5


def test_benchmark_items_are_found_with_small_changes(spark):
    item = " ".join(f"word{i}" for i in range(40))
    filler = " ".join(f"other{i % 37}{i % 11}" for i in range(120))
    docs = [(0, f"{filler} {item.upper()}, {filler}"), (1, filler), (2, None), (3, ""), (4, f"x {item.replace('word20 ', 'new ')}")]
    found = benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"),
                              spark.createDataFrame([(9, item), (8, None), (7, "too short")], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(0, 9), (4, 9)}


def test_items_of_any_length_are_found(spark):
    """Items of one to twelve words, copied into documents, against a search word by word."""
    items = [(n, " ".join(f"item{n}w{i}" for i in range(n))) for n in range(1, 13)] + [(99, ""), (100, "item2w0, Item2w1!")]
    docs = [(n, f"before it {text} comes {text.upper()} after") for n, text in items[:12]] + [(50, "item2w0"), (51, None), (52, "item3w0 item3w1 x")]
    frames = (spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    found = {(r.doc_id, r.item_id, r.start) for r in benchmark_matches(*frames).collect()}
    assert found == {(n, n, 2) for n in range(1, 13)} | {(2, 100, 2)}
    assert {r.item_id for r in benchmark_matches(*frames, least_words=4).collect()} == set(range(4, 13))


def test_every_similar_passage_is_found(spark):
    """Each inner word of an item is exchanged in turn, at different places of a document."""
    item = [f"{'long' * (i % 4)}word{i}" for i in range(48)]
    docs = []
    for i in range(5, 43):
        for before in range(4):
            passage = [*item[:i], f"somethingelse{i}{before}", *item[i + 1:]]
            docs.append((len(docs), " ".join([*["before"] * before, *passage, *(f"after{j}" for j in range(30))])))
    found = benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"),
                              spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    assert {(r.doc_id, r.start) for r in found} == {(d, d % 4) for d, _ in docs}
    assert all(math.isclose(r.similarity, 39 / 49) for r in found)  # 5 of 44 shingles differ


def _figures(text):
    """All columns but the host's, counted word by word."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {i + j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(3)}
    chars, symbols, again = sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines))
    base = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), chars, symbols, again, len(repeated), base, base or 10 * symbols > chars or 3 * again > len(words)


def test_document_figures(spark, sf01):
    docs = [(r.doc_id, r.text, r.source) for r in jobs.read_corpus(spark, sf01).collect()]
    docs += [(-1, "a b c x a b c", "s"), (-2, None, None), (-3, "l # 1\nl # 1\n \n \n", "s"), (-4, "a a a a", "s"), (-5, "é\u00a0b " * 60, None)]
    rows = judge_documents(spark.createDataFrame(docs, "doc_id long, text string, source string")).collect()
    got = {r.doc_id: (*tuple(r)[1:7], r.rules_failed) for r in rows}
    assert got == {doc_id: _figures(text) for doc_id, text, _ in docs}
    assert all(r.kept == (not r.rules_failed and not r.host_failed) for r in rows)


def test_host_far_above_the_usual_rate_loses_all_documents(spark):
    prose = " ".join(f"word{i}" for i in range(60))
    docs = [(f"host{h}", prose if i % 20 else "short") for h in range(20) for i in range(200)]
    docs += [("bad", prose if i % 5 > 1 else "short") for i in range(200)]
    frame = spark.createDataFrame(docs, "source string, text string").withColumn("doc_id", F.monotonically_increasing_id())
    sources = frame.select("doc_id", "source")
    lost = judge_documents(frame).where("host_failed").join(sources, "doc_id").groupBy("source").count().collect()
    assert [tuple(r) for r in lost] == [("bad", 200)]


def test_junk_on_a_good_host_is_rejected(spark):
    prose = " ".join(f"word{i}" for i in range(60))
    docs = [(i, f"{prose} {i}", "s") for i in range(20)]
    docs += [(20, prose.replace("word", "#$%"), "s"), (21, "\n".join([*prose.split(), *["same"] * 40]), "s")]  # made-up junk
    rows = judge_documents(spark.createDataFrame(docs, "doc_id long, text string, source string")).collect()
    assert {r.doc_id for r in rows if not r.kept} == {20, 21} and not any(r.host_failed for r in rows)


def test_quality_stage_drops_documents_without_id(spark):
    prose = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, prose, "s"), (None, prose, "s"), (2, "short", "s")], "doc_id long, text string, source string")
    assert [r.doc_id for r in corpus_pipeline.quality_rules(spark, docs, "").collect()] == [1]


def test_longest_url_rule_wins(spark):
    urls = ["http://A.example.NET/en/1?x", "http://b.net/", "no url", None, "x://net?y"]
    host, path = url_host(F.col("u")), url_path(F.col("u"))
    rule, verdict = matching_rule(host, path, jobs.URL_RULES)
    rows = spark.createDataFrame([(u,) for u in urls], "u string").select(host, path, rule, verdict).collect()
    assert [tuple(r) for r in rows] == [("a.example.net", "/en/1", "example.net/en/", "allow"), ("b.net", "/", "net/", "block"),
                                        ("", "", None, None), ("", "", None, None), ("net", "", None, None)]


def test_hosts_of_worthless_pages_are_blocked(spark):
    table, prose = "<td>one | two | three |</td>" * 9, "<p>plain words about the sea</p>" * 9
    stuffed = "<p>casino poker slots jackpot</p>" * 9  # made-up spam
    hosts = {"good.example.com": [prose] * 40, "tables.example.com": [table] * 40, "best-casino.example.com": [prose] * 12,
             "new.example.com": [stuffed] * 12, "mixed.example.com": [prose] * 39 + [stuffed], "more.example.org": [prose] * 200}
    pages = [(f"http://{host}/{i}", html) for host, own in hosts.items() for i, html in enumerate(own)]
    rows = judge_urls(spark.createDataFrame(pages, "url string, html string").withColumn("page_id", F.lit(1)), ()).collect()
    assert {r.host for r in rows if r.verdict == "block"} == {"best-casino.example.com", "new.example.com"}


def test_host_far_above_the_usual_rate_is_blocked(spark):
    failures = {"often": 30, **{f"host{i}": 1 for i in range(20)}}
    rows = [(f"{host}.example.com", i < n) for host, n in failures.items() for i in range(100)]
    found = host_reputation(spark.createDataFrame(rows, "host string, failed boolean")).where("blocked").collect()
    assert [r.host for r in found] == ["often.example.com"]


def test_labelled_outcomes_judge_hosts(spark):
    # Outcomes made up for the test: they contradict what the urls say, and hosts without any follow their domain.
    failing = {"a.bad.com": 1.0, "b.bad.com": 0.9, "casino.fine.org": 0.0, "b.fine.org": 0.05, "unseen.else.org": 0.0}
    labelled = [(f"http://{host}/{i}", i < share * 100) for host, share in failing.items() for i in range(100)] + [("http://a.bad.com/", None)]
    urls = ["http://a.bad.com/x", "http://new.bad.com/", "http://casino.fine.org/", "http://new.fine.org/", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string").withColumn("html", F.lit("casino " * 20))
    rows = judge_urls(pages, (), spark.createDataFrame(labelled, "url string, failed boolean")).collect()
    assert {r.page_id for r in rows if r.verdict == "block"} == {0, 1}
    assert len(rows) == len(urls)
