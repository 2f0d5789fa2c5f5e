"""Reports, conversion and the hourly run on a few rows made up for the tests."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from tidemark.operators.prices import stamped_price_rows
from tidemark.plans import attendance, prices
from tidemark.schemas import TABLES, nullable

DAY, NEXT = dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 2)


def save(spark, root, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, nullable(TABLES[name])).coalesce(1).write.mode("append").parquet(f"{root}/{name}.parquet")


def answer(number, run_id, endpoint, body, status=200):
    at = dt.datetime(2025, 3, 2, 8, run_id)
    return number, run_id, endpoint, "u", 1, at, at, status, body, None


@pytest.fixture()
def stored(spark, workdir):
    save(spark, workdir,
         gold_price=[(1, Decimal("10.00"), DAY), (2, Decimal("11.50"), DAY.replace(hour=23)), (3, None, None)],
         crypto_price=[(1, "a<b&c", Decimal("0.00000001"), DAY.replace(hour=5)), (2, "late", None, DAY.replace(hour=5)),
                       (3, "btc", Decimal("7"), NEXT)],
         recipients=[(1, " Ann@Example.com ", "price", True), (2, "ann@example.com", "price", True),
                     (3, "off@example.com", "price", False), (4, None, "price", True), (5, "x@example.com", "attendance", True)])
    return workdir


@pytest.fixture()
def polled(spark, stored):
    save(spark, stored, api_responses=[
        answer(1, 1, "gold", '{"price": 100.126}'), answer(2, 1, "crypto", '{"btc": {"usd": 2}, "eth": {"usd": null}}'),
        answer(3, 1, "fx", '{"rates": {"THB": 30}}'),
        answer(4, 2, "gold", '{"price": 5}'), answer(5, 2, "crypto", '{"btc": {}}'), answer(6, 2, "fx", '{"rates": {"THB": 0}}'),
        answer(7, 3, "gold", '{"price": "5"}'), answer(8, 3, "fx", '{"rates": {"THB": 1}}'),
        answer(9, 4, "gold", '{"price": 5}'), answer(10, 4, "fx", None, 500)])
    return stored


def test_price_tables_and_pages(spark, stored):
    tables = {(r.day.day, r.target): r for r in prices.html_price_tables(spark, stored).collect()}
    assert {k: r.rows for k, r in tables.items()} == {
        (1, "gold_price"): 2, (1, "crypto_price"): 2, (2, "gold_price"): 0, (2, "crypto_price"): 1}
    gold, coins = tables[1, "gold_price"].html, tables[1, "crypto_price"].html
    assert gold.index("<td>11.50</td>") < gold.index("<td>10.00</td>")
    assert coins.index("<td>late</td>") < coins.index("<td>a&lt;b&amp;c</td>")  # equal times: the larger id first
    assert "<td></td>" in coins and "<td>0.00000001</td>" in coins
    assert "<td>" not in tables[2, "gold_price"].html
    pages = {r.report_date.day: r for r in prices.daily_price_report(spark, stored).collect()}
    assert [(d, r.gold_rows, r.coin_rows, r.path) for d, r in sorted(pages.items())] == [
        (1, 2, 2, "daily_price_report_2025-03-01.html"), (2, 0, 1, "daily_price_report_2025-03-02.html")]
    for day, page in pages.items():
        assert f"Daily Price Report - 2025-03-0{day}" in page.html
        assert tables[day, "gold_price"].html in page.html and tables[day, "crypto_price"].html in page.html


def test_report_reads_each_table_once(spark, stored):
    plan = prices.daily_price_report(spark, stored)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 2


def test_outbox_has_one_message_per_day_and_address(spark, stored):
    rows = sorted(prices.report_outbox(spark, stored).collect())
    assert [(r.report_date.day, r.address, r.subject, r.attachment) for r in rows] == [
        (d, "ann@example.com", f"Daily Price Report - 2025-03-0{d}", f"daily_price_report_2025-03-0{d}.html") for d in (1, 2)]


def test_report_files_hold_the_pages(spark, stored):
    prices.write_price_reports(spark, stored, f"{stored}/reports")
    for page in prices.daily_price_report(spark, stored).collect():
        with open(f"{stored}/reports/{page.path}", encoding="utf-8") as file:
            assert file.read() == page.html


def test_conversion_and_rejections(spark, polled):
    assert {(r.run_id, r.asset): (r.usd, r.thb) for r in prices.thb_conversion(spark, polled).collect()} == {
        (1, "gold"): (100.126, pytest.approx(3003.78)), (1, "btc"): (2, 60), (1, "eth"): (None, None)}
    assert sorted(map(tuple, prices.rejected_runs(spark, polled).collect())) == [(2, "crypto"), (3, "gold"), (4, "rate")]


def test_hourly_run_stores_converts_and_reports(spark, polled):
    runs = {r.run_id: tuple(r)[1:] for r in prices.hourly_price_run(spark, polled, f"{polled}/reports").collect()}
    assert runs == {1: (1, 2, 30, True, None), 2: (1, 0, 0, False, "crypto"), 3: (0, 0, 1, False, "gold"), 4: (1, 0, None, False, "rate")}
    gold = spark.read.parquet(f"{polled}/gold_price.parquet").where("id > 3").orderBy("id").collect()
    assert [(r.id, r.price_usd) for r in gold] == [(4, Decimal("100.13")), (5, 5), (6, 5)]
    assert [n for n in os.listdir(f"{polled}/reports") if n.endswith(".html")] == ["daily_price_report_2025-03-02.html"]
    assert spark.read.parquet(f"{polled}/report_outbox.parquet").count() == 1


def test_attendance_report(spark, workdir):
    save(spark, workdir, intern_attendance=[(1, 1, DAY.date(), DAY.replace(hour=8), DAY.replace(hour=16))])
    row, = attendance.attendance_report_html(spark, workdir).collect()
    for text in (f"Daily Attendance Report - {row.report_date}", "Total Working Days: 1", "Average Hours Worked: 8.0 hours",
                 "On-time Arrivals: 1 days"):
        assert text in row.html
