"""Price tables stored by day, and jobs that add to them. All rows are made up for the tests."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from tidemark.operators.keys import with_key_faults
from tidemark.plans import prices as jobs
from tidemark.plans.warehouse import append_rows
from tidemark.schemas import API_RESPONSES, CRYPTO_PRICE, GOLD_PRICE, nullable
from tidemark.sources.sql import StatementTimeout, run_sql_within
from tidemark.streaming.alerts import coin_jump_alerts_stream
from tidemark.streaming.alerts_sql import COIN_JUMP_ALERTS_SQL

from .oracle import assert_matches


def at(day, hour=8, minute=0):
    return dt.datetime(2025, 3, day, hour, minute)


def files(folder):
    return {name: sorted(os.listdir(f"{folder}/{name}")) for name in os.listdir(folder) if name.startswith("day=")}


def test_one_day_is_read_alone_and_appends_touch_only_their_days(spark, sf001, workdir):
    first = jobs.price_history_by_day(spark, sf001, workdir).collect()
    assert sorted(map(repr, jobs.price_history_by_day(spark, sf001, workdir).collect())) == sorted(map(repr, first))
    day = dt.date(2025, 3, 1)
    for job in (jobs.daily_gold_prices, jobs.daily_crypto_prices):
        found = job(spark, workdir, day)
        assert "PartitionFilters: [isnotnull(day" in found._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(repr, found.collect())) == sorted(map(repr, job(spark, sf001, day).collect()))
    folder = f"{workdir}/gold_price.parquet"
    before = files(folder)
    new = [(10**9 + i, Decimal(5), at(1 + i % 2)) for i in range(100)]
    append_rows(spark.createDataFrame(new, nullable(GOLD_PRICE)).repartition(8), folder)
    after = files(folder)
    grown = {name for name in after if after[name] != before.get(name)}
    assert grown == {"day=2025-03-01", "day=2025-03-02"}
    assert all(len(after[d]) <= len(before.get(d, [])) + 2 for d in grown)  # the file and its checksum


def test_backfill_stores_missing_hours_once(spark, workdir):
    answers = [(1, "gold", at(1, 8), '{"price": 1}'), (2, "gold", at(1, 9), '{"price": 2}'), (3, "gold", at(1, 9, 30), '{"price": 3}'),
               (4, "crypto", at(1, 8), '{"ada": {"usd": 4}, "eth": {"usd": 5}}')]
    rows = [(i, run, endpoint, "u", 1, time, time, 200, body, None) for i, (run, endpoint, time, body) in enumerate(answers)]
    spark.createDataFrame(rows, nullable(API_RESPONSES)).write.parquet(f"{workdir}/api_responses.parquet")
    spark.createDataFrame([(7, None, at(1, 8, 59)), (8, None, None)], nullable(GOLD_PRICE)).write.parquet(f"{workdir}/gold_price.parquet")
    spark.createDataFrame([(9, "ada", Decimal(1), at(1, 8, 1)), (10, "eth", Decimal(1), at(2, 8))],
                          nullable(CRYPTO_PRICE)).write.parquet(f"{workdir}/crypto_price.parquet")
    added = jobs.backfill_missed_hours(spark, workdir, f"{workdir}/pages").collect()
    assert sorted((r.target, r.id, r.run_id, r.symbol, int(r.price_usd)) for r in added) == [
        ("crypto_price", 11, 4, "eth", 5), ("gold_price", 9, 2, None, 2), ("gold_price", 10, 3, None, 3)]
    assert [n for n in os.listdir(f"{workdir}/pages") if n.endswith(".html")] == ["daily_price_report_2025-03-01.html"]
    assert jobs.backfill_missed_hours(spark, workdir, f"{workdir}/pages").count() == 0
    assert spark.read.parquet(f"{workdir}/gold_price.parquet").count() == 4


def test_coin_jumps_do_not_depend_on_batches(spark, sf001, workdir):
    table = spark.read.parquet(f"{sf001}/crypto_price.parquet")
    cut = table.approxQuantile("id", [0.3, 0.6], 0.01)
    slices = [table.where(f"id <= {cut[0]}"), table.where(f"id > {cut[0]} AND id <= {cut[1]}"), table.where(f"id > {cut[1]}")]
    for i, part in enumerate([slices[0], slices[1], slices[0], slices[2]]):
        part.coalesce(1).write.parquet(f"{workdir}/in/part={i}")
        job = coin_jump_alerts_stream(spark, f"{workdir}/in", f"{workdir}/out", f"{workdir}/ckpt")
    assert_matches(job.alerts(), COIN_JUMP_ALERTS_SQL, sf001)


def test_a_slow_statement_is_stopped_and_named(spark, sf001):
    with pytest.raises(StatementTimeout, match="endless was stopped at its limit of 700 ms"):
        run_sql_within(spark, sf001, "SELECT sum(id % 7) FROM range(1000000000000000)", limit_ms=700, name="endless")
    found = run_sql_within(spark, sf001, "SELECT count(*) AS n FROM pet WHERE pet_id < :most", {"most": 10**12}, limit_ms=60_000)
    assert found.first().n == spark.read.parquet(f"{sf001}/pet.parquet").count()


def test_a_small_insert_shuffles_no_keys_of_the_table(spark):
    table = spark.range(1_000_000)
    rows = spark.createDataFrame([(5,), (5,), (7,), (None,), (-3,)], "id long")
    found = with_key_faults(rows, table)
    assert sorted(tuple(r)[1:] for r in found.collect()) == [
        (False, False, False), (False, False, True), (False, True, True), (False, True, True), (True, False, False)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan.split("Initial Plan")[0]
