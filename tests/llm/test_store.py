from pyspark.sql import functions as F

from tidemark.llm.store import stored


def test_stored_rows_survive_without_their_shuffle(spark):
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    table = stored(counts)
    assert spark.conf.get(setting) == before
    assert table.agg(F.sum("count")).first()[0] == 1000
    assert sorted(table.collect()) == sorted(counts.collect())
