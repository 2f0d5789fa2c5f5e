import math
from collections import defaultdict

from tidemark.operators.forecast import WEIGHTS
from tidemark.operators.price_risk import daily_closes
from tidemark.plans.prices import price_forecast
from tidemark.sources.tables import read_table


def smoothed(logs, weight):
    level, error = logs[0], 0.0
    for log in logs[1:]:
        error += (log - level) ** 2
        level += weight * (log - level)
    return level, error


def test_forecasts_equal_smoothing_one_by_one(spark, odd, sf001):
    for root in (odd, sf001):
        closes = defaultdict(list)
        for r in daily_closes(read_table(spark, root, "gold_price"), read_table(spark, root, "crypto_price")).collect():
            closes[r.target, r.symbol].append((r.day, r.close))
        rows = {(r.target, r.symbol): r for r in price_forecast(spark, root).collect()}
        assert set(rows) == set(closes)
        for key, days in closes.items():
            days.sort()
            r, logs = rows[key], [math.log(close) for _, close in days]
            error = min(smoothed(logs, w)[1] for w in WEIGHTS)
            level, own = smoothed(logs, r.weight)
            assert math.isclose(own, error, rel_tol=1e-6, abs_tol=1e-12)
            assert math.isclose(r.forecast_close, math.exp(level), rel_tol=1e-9)
            assert (r.days, r.last_day, r.last_close) == (len(days), *days[-1]) and (r.forecast_day - r.last_day).days == 1
            assert r.low is None if len(days) < 3 else r.low <= r.forecast_close <= r.high
