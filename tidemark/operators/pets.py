"""The pet register: validating raw rows, loading them and filtering by birth date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import between_symmetric
from .positions import current_max_id, with_serial_ids

PET_COLUMNS = ["pet_id", "name", "pet_type", "birth_date", "owner"]
DEFAULT_BEGIN = dt.date(2020, 1, 1)
DEFAULT_END = dt.date(2020, 12, 31)


def _stripped(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parsed_birth_date(raw: Column) -> Column:
    """A ``YYYY-MM-DD`` text (surrounding white space ignored) as DATE; null for any other
    form or an impossible date."""
    text = _stripped(raw)
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def pet_constraint_violations(inserts: DataFrame) -> DataFrame:
    """One row per raw pet row and broken rule (name_null, pet_type_null, owner_null,
    birth_date_invalid)."""
    rules = F.array(
        F.when(F.col("name").isNull(), F.lit("name_null")),
        F.when(F.col("pet_type").isNull(), F.lit("pet_type_null")),
        F.when(F.col("owner").isNull(), F.lit("owner_null")),
        F.when(parsed_birth_date(F.col("birth_date")).isNull(), F.lit("birth_date_invalid")),
    )
    return inserts.select("row_no", F.explode(F.array_compact(rules)).alias("rule"))


def valid_pet_rows(inserts: DataFrame) -> DataFrame:
    """Raw rows that satisfy every rule, birth date cast; text kept exactly as given."""
    bd = parsed_birth_date(F.col("birth_date"))
    ok = F.col("name").isNotNull() & F.col("pet_type").isNotNull() & F.col("owner").isNotNull() & bd.isNotNull()
    return inserts.where(ok).select("row_no", "name", "pet_type", bd.alias("birth_date"), "owner")


def rejected_pet_rows(inserts: DataFrame) -> DataFrame:
    """Raw rows that break a rule, with all their broken rules."""
    reasons = (pet_constraint_violations(inserts).groupBy("row_no")
               .agg(F.sort_array(F.collect_list("rule")).alias("rules")))
    return inserts.join(reasons, "row_no")


def new_pets(pet: DataFrame, inserts: DataFrame) -> DataFrame:
    """Valid raw rows with new pet_ids above the register's largest, increasing with row_no."""
    rows = valid_pet_rows(inserts)
    return with_serial_ids(rows, ["row_no"], current_max_id(pet, "pet_id"), name="pet_id").select(
        "row_no", "pet_id", "name", "pet_type", "birth_date", "owner")


def pets_born_between(pet: DataFrame, begin: dt.date | None = DEFAULT_BEGIN,
                      end: dt.date | None = DEFAULT_END) -> DataFrame:
    """Pets born between the two bounds inclusive, in either order; none if a bound is null."""
    lo = F.lit(begin).cast("date")
    hi = F.lit(end).cast("date")
    return pet.where(between_symmetric(F.col("birth_date"), lo, hi))
