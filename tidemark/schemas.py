"""Schemas of the project's tables.

Timestamps are ``TIMESTAMP_NTZ`` (UTC wall clock, microseconds).
"""

from __future__ import annotations

from pyspark.sql import types as T

GOLD_PRICE = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("price_usd", T.DecimalType(18, 2)),
    T.StructField("created_at", T.TimestampNTZType()),
])

CRYPTO_PRICE = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("symbol", T.StringType()),
    T.StructField("price_usd", T.DecimalType(18, 8)),
    T.StructField("created_at", T.TimestampNTZType()),
])

INTERN_ATTENDANCE = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("intern_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("arrival_time", T.TimestampNTZType()),
    T.StructField("departure_time", T.TimestampNTZType()),
])

DEPARTURE_UPDATES = T.StructType([
    T.StructField("update_id", T.LongType(), False),
    T.StructField("attendance_id", T.LongType()),
    T.StructField("departure_time", T.TimestampNTZType()),
    T.StructField("logged_at", T.TimestampNTZType(), False),
])

PET = T.StructType([
    T.StructField("pet_id", T.LongType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("pet_type", T.StringType(), False),
    T.StructField("birth_date", T.DateType(), False),
    T.StructField("owner", T.StringType(), False),
])

PET_INSERTS = T.StructType([
    T.StructField("row_no", T.LongType(), False),
    T.StructField("name", T.StringType()),
    T.StructField("pet_type", T.StringType()),
    T.StructField("birth_date", T.StringType()),
    T.StructField("owner", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType(), False),
])

API_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType(), False),
    T.StructField("run_id", T.LongType(), False),
    T.StructField("endpoint", T.StringType(), False),
    T.StructField("url", T.StringType(), False),
    T.StructField("attempt", T.IntegerType(), False),
    T.StructField("requested_at", T.TimestampNTZType(), False),
    T.StructField("landed_at", T.TimestampNTZType(), False),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])

RECIPIENTS = T.StructType([
    T.StructField("recipient_id", T.LongType(), False),
    T.StructField("address", T.StringType()),
    T.StructField("report", T.StringType(), False),
    T.StructField("active", T.BooleanType(), False),
])

TABLES = {
    "gold_price": GOLD_PRICE,
    "crypto_price": CRYPTO_PRICE,
    "intern_attendance": INTERN_ATTENDANCE,
    "departure_updates": DEPARTURE_UPDATES,
    "pet": PET,
    "pet_inserts": PET_INSERTS,
    "api_responses": API_RESPONSES,
    "recipients": RECIPIENTS,
}

# Longest coin id the crypto_price table accepts (its symbol is VARCHAR(10)).
SYMBOL_MAX_CHARS = 10


def nullable(schema: T.StructType) -> T.StructType:
    """The same schema with every field nullable, as Parquet files declare them."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])
