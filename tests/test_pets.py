import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators import pets as ops
from tidemark.plans import pets as jobs
from tidemark.plans import pets_sql as sql
from tidemark.plans.warehouse import insert_given_rows
from tidemark.schemas import PET, PET_INSERTS, nullable

from .oracle import assert_matches


@pytest.mark.parametrize("name,query", [("scan_pets", sql.SCAN_PETS_SQL),
                                        ("pets_born_between", sql.PETS_BORN_BETWEEN_SQL),
                                        ("pet_constraint_violations", sql.PET_CONSTRAINT_VIOLATIONS_SQL)])
@pytest.mark.parametrize("root_name", ["sf01", "odd"])
def test_matches_sql(spark, request, name, query, root_name):
    root = request.getfixturevalue(root_name)
    assert_matches(getattr(jobs, name)(spark, root), query, root)


def test_insert_matches_sql(spark, sf01, workdir):
    for t in ("pet", "pet_inserts"):
        spark.read.parquet(f"{sf01}/{t}.parquet").write.parquet(f"{workdir}/{t}.parquet")
    assert_matches(jobs.insert_pet_rows(spark, workdir), sql.INSERT_PET_ROWS_SQL, sf01)
    # The register now holds the old rows and the appended ones.
    old = spark.read.parquet(f"{sf01}/pet.parquet").count()
    new = ops.valid_pet_rows(spark.read.parquet(f"{sf01}/pet_inserts.parquet")).count()
    assert spark.read.parquet(f"{workdir}/pet.parquet").count() == old + new


def test_literal_rows_and_symmetric_range(spark):
    pet = spark.createDataFrame([
        (1, "Max", "Dog", dt.date(2018, 7, 5), "Jane"),
        (2, "Susie", "Cat", dt.date(2019, 5, 1), "Phil"),
        (3, "Lester", "Hamster", dt.date(2020, 6, 23), "Lily"),
        (4, "Quincy", "Parrot", dt.date(2013, 8, 11), "Anne"),
    ], nullable(PET))
    a = [r.pet_id for r in ops.pets_born_between(pet, dt.date(2020, 1, 1), dt.date(2020, 12, 31)).collect()]
    b = [r.pet_id for r in ops.pets_born_between(pet, dt.date(2020, 12, 31), dt.date(2020, 1, 1)).collect()]
    assert a == b == [3]
    assert ops.pets_born_between(pet, None, dt.date(2020, 12, 31)).count() == 0
    assert ops.pets_born_between(pet, dt.date(2020, 6, 23), dt.date(2020, 6, 23)).count() == 1


def test_birth_date_rules(spark):
    loaded = dt.datetime(2025, 1, 1)
    raw = spark.createDataFrame([
        (1, "a", "Dog", " 2020-02-29 ", "o", loaded),
        (2, "b", "Dog", "2021-02-30", "o", loaded),
        (3, "c", "Dog", "29/02/2020", "o", loaded),
        (4, "", " ", "", "o", loaded),
        (5, None, "Dog", "unknown", None, loaded),
        (6, "f", "Dog", None, "o", loaded),
    ], nullable(PET_INSERTS))
    rules = sorted((r.row_no, r.rule) for r in ops.pet_constraint_violations(raw).collect())
    assert rules == [(2, "birth_date_invalid"), (3, "birth_date_invalid"), (4, "birth_date_invalid"),
                     (5, "birth_date_invalid"), (5, "name_null"), (5, "owner_null"),
                     (6, "birth_date_invalid")]
    valid = ops.valid_pet_rows(raw).collect()
    assert [(r.row_no, r.birth_date) for r in valid] == [(1, dt.date(2020, 2, 29))]


def test_given_rows_take_defaults_or_nothing_is_written(spark, workdir):
    pet = {"name": "Max ", "pet_type": "Dog", "birth_date": dt.date(2018, 7, 5), "owner": "Jane"}
    assert [r.pet_id for r in insert_given_rows(spark, workdir, "pet", [pet, pet]).collect()] == [1, 2]
    for bad in ({**pet, "owner": None}, {**pet, "colour": "red"}):
        with pytest.raises(ValueError):
            insert_given_rows(spark, workdir, "pet", [pet, bad])
    assert [r.pet_id for r in insert_given_rows(spark, workdir, "pet", [pet]).collect()] == [3]
    assert [r.name for r in spark.read.parquet(f"{workdir}/pet.parquet").collect()] == ["Max "] * 3
    prices = insert_given_rows(spark, workdir, "gold_price", [{}, {}]).collect()
    assert prices[0].created_at == prices[1].created_at is not None and prices[0].price_usd is None


def test_given_rows_of_a_frame(spark, workdir):
    pet = {"name": "Max ", "pet_type": "Dog", "birth_date": dt.date(2018, 7, 5), "owner": "Jane"}
    insert_given_rows(spark, workdir, "pet", [pet])
    born = F.date_add(F.lit(dt.date(2020, 1, 1)), F.col("id").cast("int"))
    many = spark.range(1000).repartition(7).select(born.alias("birth_date"), F.lit("Cat").alias("pet_type"),
                                                   F.lit("Mia").alias("name"), F.col("id").cast("string").alias("owner"))
    for bad in (many.withColumn("owner", F.expr("nullif(owner, '500')")), many.drop("name"), many.withColumn("colour", F.lit("red"))):
        with pytest.raises(ValueError):
            insert_given_rows(spark, workdir, "pet", bad)
    insert_given_rows(spark, workdir, "pet", many)
    rows = spark.read.parquet(f"{workdir}/pet.parquet").where("name = 'Mia'").orderBy("pet_id").collect()
    assert [(r.pet_id, r.owner) for r in rows] == [(i + 2, str(i)) for i in range(1000)]
    assert spark.read.parquet(f"{workdir}/pet.parquet").count() == 1001
    price = insert_given_rows(spark, workdir, "gold_price", spark.createDataFrame([("1.50",)], "price_usd string")).first()
    assert (price.id, str(price.price_usd)) == (1, "1.50") and price.created_at is not None
