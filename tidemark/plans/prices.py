"""Price jobs over a folder of tables.

Read-only jobs take the folder holding ``api_responses``, ``gold_price``,
``crypto_price`` and ``recipients``. Jobs that write take a warehouse folder
whose tables they read, create when absent, and append to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import appends, catalog, conversion, forecast, health, price_risk, price_trends, prices, reports
from ..operators.positions import current_max_id, with_serial_ids
from ..schemas import CRYPTO_PRICE, GOLD_PRICE
from ..session import scratch_path
from ..sources import feeds
from ..sources.tables import read_table, table_path
from .warehouse import append_rows, create_table, materialize, write_by_day


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_responses")


def _gold(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "gold_price")


def _crypto(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "crypto_price")


# Answer parsing -----------------------------------------------------------------

def gold_spot_prices(spark: SparkSession, root: str) -> DataFrame:
    return feeds.gold_spot_prices(_responses(spark, root))


def crypto_asset_quotes(spark: SparkSession, root: str) -> DataFrame:
    return feeds.crypto_asset_quotes(_responses(spark, root))


def fx_thb_rates(spark: SparkSession, root: str) -> DataFrame:
    return feeds.fx_rates(_responses(spark, root))


def coin_catalog_entries(spark: SparkSession, root: str) -> DataFrame:
    return feeds.coin_catalog_entries(_responses(spark, root))


def catalog_sizes(spark: SparkSession, root: str) -> DataFrame:
    return feeds.catalog_sizes(_responses(spark, root))


def quote_of_day(spark: SparkSession, root: str) -> DataFrame:
    return feeds.quote_of_day(_responses(spark, root))


# Conversion ---------------------------------------------------------------------

def align_runs(spark: SparkSession, root: str) -> DataFrame:
    return conversion.align_runs(_responses(spark, root)).select("run_id", "gold_usd", "coins", "thb_rate")


def rejected_runs(spark: SparkSession, root: str) -> DataFrame:
    return conversion.rejected_runs(_responses(spark, root))


def thb_conversion(spark: SparkSession, root: str) -> DataFrame:
    return conversion.thb_conversion(_responses(spark, root))


def crypto_thb_map(spark: SparkSession, root: str) -> DataFrame:
    return conversion.crypto_thb_map(_responses(spark, root))


def gold_in_thb(spark: SparkSession, root: str) -> DataFrame:
    return conversion.gold_in_thb(_responses(spark, root)).drop("polled_at")


def crypto_in_thb(spark: SparkSession, root: str) -> DataFrame:
    return conversion.crypto_in_thb(_responses(spark, root))


def gold_thb_daily(spark: SparkSession, root: str) -> DataFrame:
    return conversion.gold_thb_daily(_responses(spark, root))


def price_labels(spark: SparkSession, root: str) -> DataFrame:
    return conversion.price_labels(_responses(spark, root))


def price_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    return conversion.price_constraint_violations(_responses(spark, root))


# Poll health and catalogs -------------------------------------------------------

def response_error_rates(spark: SparkSession, root: str) -> DataFrame:
    return health.response_error_rates(_responses(spark, root))


def run_completeness(spark: SparkSession, root: str) -> DataFrame:
    return health.run_completeness(_responses(spark, root))


def response_outcomes(spark: SparkSession, root: str, quarantine_root: str | None = None) -> DataFrame:
    """Outcome of every distinct response; bad ones are written to a quarantine table.

    The quarantine table (``response_quarantine.parquet``) goes under
    ``quarantine_root``, a fresh folder under the checkpoint folder by default.
    """
    responses = _responses(spark, root)
    quarantine_root = quarantine_root or scratch_path(spark, "quarantine")
    health.quarantined_responses(responses).write.mode("append").parquet(
        table_path(quarantine_root, "response_quarantine"))
    return health.response_outcomes(responses)


def catalog_coin_changes(spark: SparkSession, root: str) -> DataFrame:
    return catalog.catalog_coin_changes(_responses(spark, root))


def coin_catalog_history(spark: SparkSession, root: str) -> DataFrame:
    return catalog.coin_catalog_history(_responses(spark, root))


def stored_coins_not_in_catalog(spark: SparkSession, root: str) -> DataFrame:
    return catalog.stored_coins_not_in_catalog(_crypto(spark, root), _responses(spark, root))


# Stored price tables ------------------------------------------------------------

def _latest_day(df: DataFrame, as_of: dt.date | None) -> dt.date:
    return as_of or prices.latest_day(df) or dt.date.today()


def daily_gold_prices(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Gold rows of one day; ``as_of`` defaults to the day of the latest insert."""
    gold = _gold(spark, root)
    return prices.daily_gold_prices(gold, _latest_day(gold, as_of))


def daily_crypto_prices(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Coin rows of one day; ``as_of`` defaults to the day of the latest insert."""
    crypto = _crypto(spark, root)
    return prices.daily_crypto_prices(crypto, _latest_day(crypto, as_of))


def daily_coin_ohlc(spark: SparkSession, root: str) -> DataFrame:
    return prices.daily_coin_ohlc(_crypto(spark, root))


def gold_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    return prices.gold_daily_summary(_gold(spark, root))


def latest_price_per_coin(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    return prices.latest_price_per_coin(_crypto(spark, root), as_of)


def approx_distinct_coins_per_day(spark: SparkSession, root: str) -> DataFrame:
    return prices.approx_distinct_coins_per_day(_crypto(spark, root))


def approx_monthly_price_median(spark: SparkSession, root: str) -> DataFrame:
    return prices.approx_monthly_price_median(_crypto(spark, root))


def top_coins_by_rows(spark: SparkSession, root: str) -> DataFrame:
    return prices.top_coins_by_rows(_crypto(spark, root))


def gold_poll_gaps(spark: SparkSession, root: str) -> DataFrame:
    return prices.gold_poll_gaps(_gold(spark, root))


def prices_newest_first(spark: SparkSession, root: str) -> DataFrame:
    return prices.prices_newest_first(_gold(spark, root), _crypto(spark, root))


def daily_top_movers(spark: SparkSession, root: str) -> DataFrame:
    return price_trends.daily_top_movers(_crypto(spark, root))


def gold_coin_correlation(spark: SparkSession, root: str) -> DataFrame:
    return price_trends.gold_coin_correlation(_gold(spark, root), _crypto(spark, root))


def thb_price_history(spark: SparkSession, root: str) -> DataFrame:
    return price_trends.thb_price_history(_gold(spark, root), _crypto(spark, root), fx_thb_rates(spark, root))


def price_risk_profile(spark: SparkSession, root: str) -> DataFrame:
    return price_risk.price_risk_profile(_gold(spark, root), _crypto(spark, root))


def price_forecast(spark: SparkSession, root: str) -> DataFrame:
    return forecast.price_forecast(_gold(spark, root), _crypto(spark, root))


def price_history_by_day(spark: SparkSession, root: str, history: str | None = None) -> DataFrame:
    """Store both price tables under ``history``, one folder per day, and return each day's rows and summed prices.

    The folder can serve as a warehouse: reports of one day then read only that day, and appends touch only their
    days. Running again replaces the stored days with the same rows.
    """
    history = history or scratch_path(spark, "price-history")
    parts = []
    for target, table in (("gold_price", _gold(spark, root)), ("crypto_price", _crypto(spark, root))):
        write_by_day(table, table_path(history, target), replace=True)
        parts.append(read_table(spark, history, target).groupBy("day").agg(
            F.count(F.lit(1)).alias("rows"), F.sum(F.col("price_usd").cast("decimal(24,8)")).cast("decimal(38,8)").alias("total_usd"))
            .select(F.lit(target).alias("target"), "day", "rows", "total_usd"))
    return parts[0].unionByName(parts[1])


# Reports ------------------------------------------------------------------------

def _stamped(spark: SparkSession, root: str) -> DataFrame:
    return prices.stamped_price_rows(_gold(spark, root), _crypto(spark, root))


def html_price_tables(spark: SparkSession, root: str) -> DataFrame:
    return reports.html_price_tables(_stamped(spark, root))


def daily_price_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_price_report(_stamped(spark, root))


def report_outbox(spark: SparkSession, root: str) -> DataFrame:
    return reports.report_outbox(reports.report_days(_stamped(spark, root)), read_table(spark, root, "recipients"))


# Appends and ids ----------------------------------------------------------------

def assign_serial_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids the coin rows of every run's answer would get after crypto_price's largest id."""
    rows, _ = appends.crypto_price_rows(_responses(spark, root))
    start = current_max_id(_crypto(spark, root), "id")
    return with_serial_ids(rows, ["created_at", "run_id", "symbol"], start).select(
        "run_id", "symbol", "created_at", "id")


def create_price_tables(spark: SparkSession, warehouse: str) -> DataFrame:
    """Create gold_price and crypto_price when absent (keeping rows); report their row counts."""
    counts = []
    for name, schema in (("gold_price", GOLD_PRICE), ("crypto_price", CRYPTO_PRICE)):
        path = table_path(warehouse, name)
        create_table(spark, path, schema)
        counts.append(spark.read.parquet(path).select(F.lit(name).alias("table_name"),
                                                      F.count(F.lit(1)).alias("row_count")))
    return counts[0].unionByName(counts[1])


def append_gold_prices(spark: SparkSession, warehouse: str) -> DataFrame:
    """Append one rounded gold price per run to the warehouse's gold_price; return the rows.

    Failed runs are appended with their reason to ``gold_price_rejects.parquet``.
    """
    responses = read_table(spark, warehouse, "api_responses")
    path = table_path(warehouse, "gold_price")
    create_table(spark, path, GOLD_PRICE)
    _, failed = appends.gold_price_rows(responses)
    rows = materialize(appends.new_gold_prices(responses, spark.read.parquet(path)))
    append_rows(rows.select("id", "price_usd", "created_at"), path)
    append_rows(failed, table_path(warehouse, "gold_price_rejects"))
    return rows


def append_crypto_prices(spark: SparkSession, warehouse: str) -> DataFrame:
    """Append every coin price of every run that did not fail; return the rows.

    Failed runs are quarantined with their reason in ``crypto_price_rejects.parquet``.
    """
    responses = read_table(spark, warehouse, "api_responses")
    path = table_path(warehouse, "crypto_price")
    create_table(spark, path, CRYPTO_PRICE)
    _, failed = appends.crypto_price_rows(responses)
    rows = materialize(appends.new_crypto_prices(responses, spark.read.parquet(path)))
    append_rows(rows.select("id", "symbol", "price_usd", "created_at"), path)
    append_rows(failed, table_path(warehouse, "crypto_price_rejects"))
    return rows


def backfill_missed_hours(spark: SparkSession, warehouse: str, reports_root: str | None = None) -> DataFrame:
    """Store the landed prices of hours in which gold or a coin has no stored row, and rebuild the reports of their days.

    Several prices of one missing hour are all stored. Running again stores nothing. Returns the stored rows.
    """
    responses = read_table(spark, warehouse, "api_responses")
    added = []
    for target, (found, _), by in (("gold_price", appends.gold_price_rows(responses), ()),
                                   ("crypto_price", appends.crypto_price_rows(responses), ("symbol",))):
        table = read_table(spark, warehouse, target)
        new = with_serial_ids(appends.missing_hours(found, table, by), ["created_at", "run_id", *by], current_max_id(table, "id"))
        symbol = F.col("symbol") if by else F.lit(None).cast("string").alias("symbol")
        added.append(materialize(new.select(F.lit(target).alias("target"), "id", "run_id", symbol,
                                            F.col("price_usd").cast("decimal(24,8)").alias("price_usd"), "created_at")))
    for rows, (target, schema) in zip(added, (("gold_price", GOLD_PRICE), ("crypto_price", CRYPTO_PRICE))):
        append_rows(rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]), table_path(warehouse, target))
    both = added[0].unionByName(added[1])
    rebuild_price_reports(spark, warehouse, both.select(F.col("created_at").cast("date").alias("day")).distinct(), reports_root)
    return both


def write_price_reports(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write every day's price report to ``out_root`` (one file per day); return the manifest."""
    from .report_files import write_report_files
    out_root = out_root or scratch_path(spark, "price-reports")
    return write_report_files(_stamped(spark, root), out_root)


def rebuild_price_reports(spark: SparkSession, warehouse: str, days: DataFrame, reports_root: str | None = None) -> DataFrame:
    """Write the reports of the ``day``s anew from the stored prices; return ``report_date, path`` of each with rows."""
    from .report_files import write_report_files
    stored = prices.rows_of_days(_gold(spark, warehouse), days), prices.rows_of_days(_crypto(spark, warehouse), days)
    rows = prices.stamped_price_rows(*stored).join(days, "day", "left_semi")
    files = write_report_files(rows, reports_root or scratch_path(spark, "price-reports"))
    return reports.report_days(files.withColumnRenamed("report_date", "day"))


def hourly_price_run(spark: SparkSession, warehouse: str, reports_root: str | None = None) -> DataFrame:
    """The whole hourly job over every landed run in the warehouse.

    Appends gold and coin prices (independently), converts each run to THB, and
    for the days of converted runs rebuilds the daily report from the final
    tables, writes it under ``reports_root`` (replacing that day's file) and
    appends one outbox message per active price recipient. Failed runs are
    quarantined. Returns one row per run: rows stored, rate, converted, reason.
    """
    responses = read_table(spark, warehouse, "api_responses")
    gold_rows = append_gold_prices(spark, warehouse)
    coin_rows = append_crypto_prices(spark, warehouse)

    judged = conversion.with_rejection(conversion.align_runs(responses))
    status = materialize(judged.select("run_id", "thb_rate", "reason", "gold_polled_at"))
    gold_n = gold_rows.groupBy("run_id").agg(F.count(F.lit(1)).cast("int").alias("gold_stored"))
    coin_n = coin_rows.groupBy("run_id").agg(F.count(F.lit(1)).cast("int").alias("coins_stored"))
    result = (status.join(gold_n, "run_id", "left").join(coin_n, "run_id", "left")
              .select("run_id", F.coalesce("gold_stored", F.lit(0)).alias("gold_stored"),
                      F.coalesce("coins_stored", F.lit(0)).alias("coins_stored"), "thb_rate",
                      F.col("reason").isNull().alias("converted"), "reason"))

    days = materialize(status.where(F.col("reason").isNull())
                       .select(F.col("gold_polled_at").cast("date").alias("day")).distinct())
    outbox = reports.report_outbox(rebuild_price_reports(spark, warehouse, days, reports_root),
                                   read_table(spark, warehouse, "recipients"))
    append_rows(outbox, table_path(warehouse, "report_outbox"))
    return result


#: Pets born in a range whose bounds come in either order, and the range that is asked for by default.
PETS_BORN_STATEMENT = ("SELECT * FROM pet WHERE birth_date BETWEEN :begin_date AND :end_date "
                       "OR birth_date BETWEEN :end_date AND :begin_date")
PETS_BORN_VALUES = {"begin_date": dt.date(2020, 1, 1), "end_date": dt.date(2020, 12, 31)}


def price_table_sql(spark: SparkSession, root: str, statement: str | None = None,
                    args: dict | list | None = None) -> DataFrame:
    """Run a SQL statement with bound values over the pet, attendance and price tables.

    Without a statement, runs the register's birth-date range query with named
    values (2020-01-01 to 2020-12-31, bounds in either order).
    """
    from ..sources.sql import run_sql
    if statement is None:
        statement, args = PETS_BORN_STATEMENT, PETS_BORN_VALUES
    return run_sql(spark, root, statement, args)


def jdbc_price_tables(spark: SparkSession, root: str, url: str | None = None,
                      query_timeout: int | None = None) -> DataFrame:
    """Append the price and attendance tables to a database and read them back in parallel.

    Without ``url`` an embedded in-memory Derby database private to this process
    is used. Returns, per table, the rows written and the rows read back.
    """
    import uuid
    from ..sources.jdbc import read_jdbc, write_jdbc
    url = url or f"jdbc:derby:memory:tidemark_{uuid.uuid4().hex[:8]};create=true"
    counts = []
    for name in ("gold_price", "crypto_price", "intern_attendance"):
        df = read_table(spark, root, name)
        write_jdbc(df, url, name.upper())
        back = read_jdbc(spark, url, name.upper(), partition_column="id", num_partitions=4,
                         query_timeout=query_timeout)
        counts.append(spark.createDataFrame([(name, df.count(), back.count())],
                                            "table_name string, rows_written long, rows_read long"))
    return counts[0].unionByName(counts[1]).unionByName(counts[2])
