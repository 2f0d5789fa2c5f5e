"""Pet register jobs: create, load, scan and filter by birth date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import pets
from ..schemas import PET
from ..sources.tables import read_table, scan_table, table_path
from .warehouse import append_rows, create_table, materialize


def scan_pets(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "pet")


def pets_born_between(spark: SparkSession, root: str, begin: dt.date | None = pets.DEFAULT_BEGIN,
                      end: dt.date | None = pets.DEFAULT_END) -> DataFrame:
    return pets.pets_born_between(read_table(spark, root, "pet"), begin, end)


def pet_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    return pets.pet_constraint_violations(read_table(spark, root, "pet_inserts"))


def _load(spark: SparkSession, warehouse: str) -> DataFrame:
    path = table_path(warehouse, "pet")
    create_table(spark, path, PET)
    inserts = read_table(spark, warehouse, "pet_inserts")
    rows = materialize(pets.new_pets(spark.read.parquet(path), inserts))
    append_rows(rows.select(*pets.PET_COLUMNS), path)
    append_rows(pets.rejected_pet_rows(inserts), table_path(warehouse, "pet_inserts_rejects"))
    return rows


def insert_pet_rows(spark: SparkSession, warehouse: str) -> DataFrame:
    """Validate waiting rows, append the valid ones to ``pet`` with new ids, quarantine the rest."""
    return _load(spark, warehouse)


def pet_load_and_filter(spark: SparkSession, warehouse: str, begin: dt.date | None = pets.DEFAULT_BEGIN,
                        end: dt.date | None = pets.DEFAULT_END) -> DataFrame:
    """Create the register if absent, load the waiting rows, scan it and filter by birth date."""
    _load(spark, warehouse)
    register = scan_table(spark, warehouse, "pet")
    return pets.pets_born_between(register, begin, end).select(*pets.PET_COLUMNS)
