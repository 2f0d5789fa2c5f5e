"""Parsing the JSON answers of the gold, coin, rate, catalog and quote polls.

The ``..._value`` functions read one parsed body, the variant column ``v``. The batch jobs and the price stream
share them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import (elements, is_number_type, json_decimal, json_number, json_string, json_text, members, value_type,
                         with_json)
from ..schemas import SYMBOL_MAX_CHARS
from .responses import OK_STATUS, answers

THB = "THB"
QUOTE_PREFIX = 'Quote of the day: "'


def gold_value() -> Column:
    """The gold price as DOUBLE; null when quoted, null or missing."""
    return json_number(F.col("v"), "$.price")


def gold_money() -> Column:
    """The gold price as the price table stores it."""
    return json_decimal(F.col("v"), "$.price", 2)


def rate_value(currency: str = THB) -> Column:
    """``rates.<currency>`` when it is a number."""
    return json_number(F.col("v"), f"$.rates.{currency}")


def coins_value(price_scale: int = 8) -> Column:
    """A coin answer as MAP coin -> (usd, usd_dec, status); see ``coin_quotes``. Null when it is no object."""
    return F.transform_values(members(F.col("v")), lambda k, x: F.struct(
        json_number(x, "$.usd").alias("usd"), json_decimal(x, "$.usd", price_scale).alias("usd_dec"), _member_status(x).alias("status")))


def _member_status(x: Column) -> Column:
    t = value_type(x, "$.usd")
    return (F.when(~F.schema_of_variant(x).startswith("OBJECT"), F.lit("invalid"))
            .when(t.isNull(), F.lit("missing"))
            .when(t == "VOID", F.lit("null"))
            .when(is_number_type(t), F.lit("ok"))
            .otherwise(F.lit("invalid")))


def coins_parsed(coins: Column) -> Column:
    """True for an object whose members all have a numeric or null ``usd``."""
    return coins.isNotNull() & ~F.exists(F.map_values(coins), lambda x: x["status"].isin("missing", "invalid"))


def coins_fit(coins: Column, max_symbol_chars: int = SYMBOL_MAX_CHARS) -> Column:
    """True when no coin id is too long for the price table and no price overflows it."""
    return ~F.exists(F.map_entries(coins), lambda e: (F.length(F.rtrim(e["key"])) > max_symbol_chars)
                     | (e["value"]["usd"].isNotNull() & e["value"]["usd_dec"].isNull()))


def gold_answers(responses: DataFrame) -> DataFrame:
    """Per run: polled_at, price (JSON number as DOUBLE), price_usd rounded to DECIMAL(18,2), valid."""
    out = answers(responses, "gold", gold_value().alias("price"), gold_money().alias("price_usd"))
    return out.select("run_id", F.col("requested_at").alias("polled_at"), "price", "price_usd",
                      F.col("price").isNotNull().alias("valid"))


def gold_spot_prices(responses: DataFrame) -> DataFrame:
    """The top-level gold price of every run's answer; quoted, null or missing prices are invalid."""
    return gold_answers(responses).select("run_id", "polled_at", "price", "valid")


def fx_rates(responses: DataFrame, currency: str = THB) -> DataFrame:
    """Per run with a rate-sheet answer: polled_at and ``rates.<currency>`` when it is a number."""
    out = answers(responses, "fx", rate_value(currency).alias("thb_rate"))
    return out.select("run_id", F.col("requested_at").alias("polled_at"), "thb_rate")


def crypto_answers(responses: DataFrame, max_symbol_chars: int = SYMBOL_MAX_CHARS) -> DataFrame:
    """Per run with a coin answer: polled_at, coins (see ``coins_value``), parsed, and failed: not parsed or over a limit."""
    out = answers(responses, "crypto", coins_value().alias("coins"))
    parsed = coins_parsed(F.col("coins"))
    return out.select("run_id", F.col("requested_at").alias("polled_at"), "coins", parsed.alias("parsed"),
                      (~parsed | ~coins_fit(F.col("coins"), max_symbol_chars)).alias("failed"))


def coin_quotes(responses: DataFrame, price_scale: int = 8) -> DataFrame:
    """One row per run and member of a coin answer that is a JSON object.

    usd is the member's numeric ``usd`` as DOUBLE, usd_dec the same number rounded
    half away from zero to DECIMAL(18, scale) (null when it does not fit), and
    status ``ok`` (numeric usd), ``null`` (usd null), ``missing`` (no usd) or
    ``invalid`` (any other usd, or a member that is not an object).
    """
    out = answers(responses, "crypto", coins_value(price_scale).alias("coins"))
    return (out.select("run_id", F.col("requested_at").alias("polled_at"), F.explode("coins").alias("coin", "x"))
            .select("run_id", "polled_at", "coin", "x.usd", "x.usd_dec", "x.status"))


def crypto_asset_quotes(responses: DataFrame) -> DataFrame:
    """One row per run and coin of every coin answer, with its USD price and status."""
    return coin_quotes(responses).select("run_id", "polled_at", "coin", "usd", "status")


def _catalogs(responses: DataFrame, *payload: Column) -> DataFrame:
    """Distinct landed catalog responses with status 200: response_id, run_id, requested_at and the payload.

    Catalogs are large, so repeated landings go only after parsing, when what crosses the shuffle is the payload.
    """
    cats = responses.where((F.col("endpoint") == "catalog") & (F.col("status") == OK_STATUS))
    return with_json(cats, "array").select("response_id", "run_id", "requested_at", *payload).dropDuplicates(["response_id"])


def coin_catalog_entries(responses: DataFrame) -> DataFrame:
    """One row per element of every landed coin catalog (a JSON array), with its position."""
    entries = F.transform(elements(F.col("v")), lambda e: F.struct(
        json_text(e, "$.id").alias("coin_id"), json_text(e, "$.symbol").alias("symbol"), json_text(e, "$.name").alias("name")))
    return (_catalogs(responses, entries.alias("entries"))
            .select("response_id", "run_id", "requested_at", F.posexplode("entries").alias("pos", "e"))
            .select("response_id", "run_id", "requested_at", F.col("pos").cast("int").alias("pos"), "e.*"))


def catalog_sizes(responses: DataFrame) -> DataFrame:
    """Number of elements of every landed catalog; null when the body is not a JSON array."""
    return _catalogs(responses, F.size(elements(F.col("v"))).alias("n")).select(
        "response_id", "run_id", "requested_at", F.when(F.col("n") >= 0, F.col("n")).cast("int").alias("coins"))


def quote_of_day(responses: DataFrame) -> DataFrame:
    """Per run with a quote answer: its date, the quote text and the greeting line."""
    out = answers(responses, "quote", json_string(F.col("v"), "$.content").alias("content"))
    return out.select("run_id", F.col("requested_at").cast("date").alias("quote_date"), "content",
                      F.concat(F.lit(QUOTE_PREFIX), F.col("content"), F.lit('"')).alias("line"))


def catalog_coin_ids(responses: DataFrame) -> DataFrame:
    """Per catalog that parses as a JSON array: response_id, requested_at and each element's id
    as text (one row with a null id for an empty catalog)."""
    ids = F.transform(elements(F.col("v")), lambda e: json_text(e, "$.id"))
    return _catalogs(responses, ids.alias("ids")).where(F.col("ids").isNotNull()).select(
        "response_id", "requested_at", F.explode_outer("ids").alias("coin_id"))
