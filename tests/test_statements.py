import time

from tidemark.plans.statements import RUNAWAY, Statement, run_statements_with_limit


def test_a_runaway_statement_ends_and_the_others_answer(spark, sf01, caplog):
    count = Statement("count", "SELECT pet_id FROM pet WHERE pet_id < ?", [10**12], 600_000)
    found = run_statements_with_limit(spark, sf01, [Statement("runaway", RUNAWAY, limit_ms=8000), count])
    pets = spark.read.parquet(f"{sf01}/pet.parquet").count()
    assert [tuple(r) for r in found.collect()] == [("runaway", 8000, "timed_out", None), ("count", 600_000, "done", pets)]
    assert "runaway was stopped at its limit of 8000 ms" in caplog.text
    # Stopped tasks use no more time: the process must be all but idle.
    handle = spark._jvm.java.lang.management.ManagementFactory.getThreadMXBean()
    workers = lambda: sum(handle.getThreadCpuTime(i) for i in handle.getAllThreadIds()
                          if (info := handle.getThreadInfo(i)) and "Executor task" in info.getThreadName())
    before = workers()
    time.sleep(2)
    assert workers() - before < 0.5e9
