"""Answers made up for the tests, and what the jobs over landed responses make of them."""

import datetime as dt
from decimal import Decimal

import pytest

from tidemark.operators import health
from tidemark.plans import prices as jobs
from tidemark.schemas import API_RESPONSES, nullable
from tidemark.sources import feeds

AT = dt.datetime(2025, 3, 1, 8)


def landed(spark, *answers):
    """Rows of (run_id, endpoint, body) or (run_id, endpoint, body, attempt, status), numbered from 1."""
    rows = []
    for i, (run_id, endpoint, body, *rest) in enumerate(answers, 1):
        attempt, status = rest or (1, 200)
        rows.append((i, run_id, endpoint, "u", attempt, AT, AT, status, body, None))
    return spark.createDataFrame(rows, nullable(API_RESPONSES))


BODIES = {"gold": '{"price": 5.5}', "crypto": '{"ada": {"usd": 2}}', "fx": '{"rates": {"THB": 33}}',
          "quote": '{"content": "so"}', "catalog": '[{"id": "ada"}]'}
FIRST_VALUE = {"gold": (feeds.gold_spot_prices, "price", 5.5), "crypto": (feeds.crypto_asset_quotes, "usd", 2.0),
               "fx": (feeds.fx_rates, "thb_rate", 33.0), "quote": (feeds.quote_of_day, "content", "so"),
               "catalog": (feeds.catalog_sizes, "coins", 1)}


@pytest.mark.parametrize("endpoint", BODIES)
def test_text_after_the_value_makes_a_body_malformed(spark, endpoint):
    good, (read, column, value) = BODIES[endpoint], FIRST_VALUE[endpoint]
    bodies = [f" \n{good}\t", f"{good}] junk", f"{good}}} junk", f"{good}, 1", f"{good}{good}", f"{good},1] x", "", "  ", "5", "null"]
    rows = landed(spark, *[(i, endpoint, body) for i, body in enumerate(bodies)])
    outcomes = {r.run_id: r.outcome for r in health.response_outcomes(rows).collect()}
    assert outcomes == {0: "ok", **{i: "malformed" for i in range(1, len(bodies))}}
    found = {r.run_id: r[column] for r in read(rows).collect()}
    assert found.pop(0) == value and not any(found.values())


def test_catalog_entries_keep_their_places_and_repeats_of_a_landing_count_once(spark):
    rows = landed(spark, (1, "catalog", '[{"id": "a", "symbol": "A", "name": "Ay"}, {"id": 7}, {"id": "a", "name": null}]'), (2, "catalog", "[]"))
    found = sorted(tuple(r)[3:] for r in feeds.coin_catalog_entries(rows.unionAll(rows)).collect())
    assert found == [(0, "a", "A", "Ay"), (1, "7", None, None), (2, "a", None, None)]


@pytest.mark.parametrize("job", [jobs.align_runs, jobs.rejected_runs, jobs.thb_conversion, jobs.crypto_in_thb, jobs.gold_thb_daily])
def test_runs_are_aligned_in_one_scan(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation") == 1 and plan.count("try_parse_json") + plan.count("parse_json(") <= 2 and "Join" not in plan


def test_stored_prices_keep_their_decimals(spark):
    rows = landed(spark, (1, "gold", '{"price": 10.005}'), (2, "crypto", '{"ada": {"usd": 1e-8}}'))
    assert feeds.gold_answers(rows).first().price_usd == Decimal("10.01")
    assert feeds.coin_quotes(rows).first().usd_dec == Decimal("0.00000001")
