import pytest

from tidemark.plans import prices as jobs
from tidemark.plans import prices_sql as sql

from .oracle import assert_matches

CASES = [(name[:-4].lower(), getattr(sql, name)) for name in dir(sql) if name.endswith("_SQL")]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("root_name", ["sf01", "odd"])
def test_matches_sql(spark, request, name, query, root_name):
    root = request.getfixturevalue(root_name)
    assert_matches(getattr(jobs, name)(spark, root), query, root, tol=1e-9)


def test_price_labels_have_two_decimals_of_the_value(spark, sf01):
    labels = {r.run_id: r for r in jobs.price_labels(spark, sf01).collect()}
    gold = {r.run_id: r.price for r in jobs.gold_spot_prices(spark, sf01).collect() if r.valid}
    rates = {r.run_id: r.thb_rate for r in jobs.fx_thb_rates(spark, sf01).collect() if r.thb_rate is not None}
    assert set(labels) == set(gold) | set(rates)
    for run_id, row in labels.items():
        if run_id in gold:
            assert row.gold_label.startswith("$") and row.gold_label[-3] == "."
            assert abs(float(row.gold_label[1:]) - gold[run_id]) <= 0.005 + 1e-9
        else:
            assert row.gold_label is None
        if run_id in rates:
            assert abs(float(row.thb_label) - rates[run_id]) <= 0.005 + 1e-9
        else:
            assert row.thb_label is None
