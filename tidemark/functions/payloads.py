"""Typed access to JSON answer bodies.

Bodies are parsed once into Spark's ``VARIANT`` with ``try_parse_json`` (null for
malformed text). Unlike ``from_json``, a variant keeps the JSON type of each
value, so a quoted number ``"12.5"`` or a JSON ``null`` can be told apart from a
real number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_json(rows: DataFrame, shape: Column | str = "object") -> DataFrame:
    """``rows`` with the text column ``body`` parsed into the variant ``v``, which takes its place.

    ``v`` is null unless the whole text is one JSON value of the ``shape``, ``object`` or ``array``. Spark's parser
    stops after the first value, so the text is parsed in an array before its own hash: anything that follows the
    value keeps the hash from being the second element. Parsing is a step of its own, done once for each row.
    """
    shape = F.lit(shape) if isinstance(shape, str) else shape
    first = F.substring(F.ltrim("body", F.lit(" \t\r\n")), 1, 1)
    framed = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(","), F.xxhash64("body").cast("string"), F.lit("]")))
    whole = F.try_variant_get("_framed", "$[1]", "bigint") == F.xxhash64("body")
    value = F.when(whole & (first == F.when(shape == "array", "[").otherwise("{")), F.try_variant_get("_framed", "$[0]", "variant"))
    return rows.withColumn("_framed", framed).withColumn("v", value).drop("_framed", "body")


def value_type(v: Column, path: str = "$") -> Column:
    """Variant type name of the value at ``path``: ``BIGINT``, ``DECIMAL(p,s)``,
    ``DOUBLE``, ``STRING``, ``VOID`` (JSON null), ``OBJECT<...>``, ...; null when absent."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def is_number_type(t: Column) -> Column:
    """True for the variant type names of JSON numbers."""
    return t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def json_number(v: Column, path: str = "$") -> Column:
    """The value at ``path`` as DOUBLE when it is a JSON number, else null."""
    return F.when(is_number_type(value_type(v, path)), F.try_variant_get(v, path, "double"))


def json_decimal(v: Column, path: str, scale: int, precision: int = 18) -> Column:
    """The JSON number at ``path`` rounded half away from zero to ``DECIMAL(precision, scale)``.

    Null when the value is not a number or does not fit.
    """
    return F.when(is_number_type(value_type(v, path)),
                  F.try_variant_get(v, path, f"decimal({precision},{scale})"))


def json_string(v: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON string (escapes decoded), else null."""
    return F.when(value_type(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def json_text(v: Column, path: str) -> Column:
    """The scalar at ``path`` rendered as text (strings as is, numbers as written); else null."""
    t = value_type(v, path)
    return F.when(t.isNotNull() & (t != "VOID") & ~t.startswith("OBJECT") & ~t.startswith("ARRAY"),
                  F.try_variant_get(v, path, "string"))


def members(v: Column) -> Column:
    """A JSON object as ``MAP<STRING, VARIANT>``; null when not an object."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def elements(v: Column) -> Column:
    """A JSON array as ``ARRAY<VARIANT>``; null when not an array."""
    return F.try_variant_get(v, "$", "array<variant>")
