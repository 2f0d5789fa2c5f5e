"""Coin catalog snapshots: listing changes and stored coins no catalog lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .positions import with_positions
from ..sources import feeds


def catalog_sets(responses: DataFrame) -> DataFrame:
    """Distinct non-null coin ids of every parsed catalog: response_id, requested_at, coin_id."""
    return (feeds.catalog_coin_ids(responses).where(F.col("coin_id").isNotNull())
            .select("response_id", "requested_at", "coin_id").distinct())


def _numbered(catalogs: DataFrame) -> DataFrame:
    """``response_id, requested_at, n``: the distinct catalogs numbered from 1 by (requested_at, response_id)."""
    return with_positions(catalogs.select("response_id", "requested_at").distinct(), ["requested_at", "response_id"], name="n")


def catalog_coin_changes(responses: DataFrame) -> DataFrame:
    """Coins added to or removed from each catalog compared with the catalog before it.

    Catalogs are ordered by (requested_at, response_id). A coin's listings carry the numbers of their catalogs; where
    the number before is missing the coin was added, and where the next is missing it was removed from that one.
    """
    # Catalog bodies are large: parse them once and keep only (catalog, coin id).
    coins = materialize(feeds.catalog_coin_ids(responses))
    catalogs = materialize(_numbered(coins))
    listed = (coins.where(F.col("coin_id").isNotNull()).select("response_id", "coin_id").distinct()
              .join(catalogs.select("response_id", "n"), "response_id"))
    by_coin = Window.partitionBy("coin_id").orderBy("n")
    around = listed.select("coin_id", "n", F.lag("n").over(by_coin).alias("before"), F.lead("n").over(by_coin).alias("after"))
    added = F.when((F.col("n") > 1) & ~F.col("before").eqNullSafe(F.col("n") - 1), F.struct(F.lit("added").alias("change"), F.col("n").alias("at")))
    removed = F.when(~F.col("after").eqNullSafe(F.col("n") + 1), F.struct(F.lit("removed").alias("change"), (F.col("n") + 1).alias("at")))
    changes = around.select("coin_id", F.inline(F.array_compact(F.array(added, removed))))
    # The last catalog has none after it, so this join also drops what it would seem to remove.
    return changes.join(catalogs.select("response_id", F.col("n").alias("at")), "at").select("response_id", "coin_id", "change")


def coin_catalog_history(responses: DataFrame) -> DataFrame:
    """Each coin's symbol and name with the period in which consecutive catalogs list it so.

    Catalogs are ordered as in ``catalog_coin_changes``. Of several entries with one id in a catalog the first counts,
    and entries without an id are passed over. ``valid_to`` is null while the last catalog still lists the coin so.
    """
    catalogs = materialize(_numbered(feeds.catalog_coin_ids(responses)))
    names = F.struct("symbol", "name")
    listed = (feeds.coin_catalog_entries(responses).where(F.col("coin_id").isNotNull())
              .groupBy("response_id", "coin_id").agg(F.min_by(names, "pos").alias("names"))
              .join(catalogs.select("response_id", "n"), "response_id"))
    by_coin = Window.partitionBy("coin_id").orderBy("n")
    before = F.lag(F.struct("n", "names")).over(by_coin)
    goes_on = F.coalesce((before["n"] == F.col("n") - 1) & before["names"].eqNullSafe(F.col("names")), F.lit(False))
    periods = (listed.withColumn("starts", (~goes_on).cast("int")).withColumn("period", F.sum("starts").over(by_coin))
               .groupBy("coin_id", "period").agg(F.min("n").alias("first"), F.count(F.lit(1)).alias("catalogs"), F.first("names").alias("names")))
    starts = catalogs.select(F.col("n").alias("first"), F.col("response_id").alias("first_response_id"), F.col("requested_at").alias("valid_from"))
    ends = catalogs.select(F.col("n").alias("end"), F.col("requested_at").alias("valid_to"))
    return (periods.withColumn("end", F.col("first") + F.col("catalogs")).join(starts, "first").join(ends, "end", "left")
            .select("coin_id", "first_response_id", "names.symbol", "names.name", "valid_from", "valid_to", "catalogs"))


def stored_coins_not_in_catalog(crypto: DataFrame, responses: DataFrame) -> DataFrame:
    """Stored symbols that no landed catalog lists, with row count and first/last insert."""
    listed = catalog_sets(responses).select(F.col("coin_id").alias("symbol")).distinct()
    # Aggregate first (partial aggregation absorbs the hot coin), then anti-join the small result.
    stats = (crypto.where(F.col("symbol").isNotNull()).groupBy("symbol")
             .agg(F.count(F.lit(1)).alias("rows"), F.min("created_at").alias("first_seen"),
                  F.max("created_at").alias("last_seen")))
    return stats.join(listed, "symbol", "left_anti")
